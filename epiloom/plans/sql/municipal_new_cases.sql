-- uses: dated_snapshots
WITH counts AS (
    SELECT codigo, date, total, max(casos) AS casos
    FROM dated_snapshots JOIN municipal_census USING (codigo)
    WHERE date IS NOT NULL AND casos IS NOT NULL GROUP BY 1, 2, 3
)
SELECT codigo, date, casos, date - lag(date) OVER w AS days_since, casos - lag(casos) OVER w AS new_cases,
       if(total > 0, new_cases * 100000 / total / days_since, NULL) AS daily_rate_100k
FROM counts WINDOW w AS (PARTITION BY codigo ORDER BY date)
