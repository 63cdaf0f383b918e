-- uses: dated_snapshots
SELECT codigo, municio AS municipality, date, activos, curados, casos, fallecidos, total AS population,
       if(total > 0, casos * 100000 / total, NULL) AS incidence_100k
FROM dated_snapshots JOIN municipal_census USING (codigo) WHERE date IS NOT NULL AND casos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo ORDER BY date DESC, casos DESC, activos DESC NULLS LAST,
                           curados DESC NULLS LAST, fallecidos DESC NULLS LAST) = 1
