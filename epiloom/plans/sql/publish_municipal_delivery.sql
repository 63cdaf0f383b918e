-- uses: ingest_municipal_files
WITH good AS (FROM ingest_municipal_files WHERE status = 'ok'),
header AS (SELECT coalesce(list_sort(list(DISTINCT split_part(e, '=', 1))), []) AS names FROM good, unnest(extras) t(e)),
rates AS (
    SELECT fecha, codigo, activos, curados, casos, fallecidos, municio AS municipality, total AS population,
           if(total = 0, nullif(sign(casos), 0) * 'inf'::DOUBLE, casos / total) AS incidence_rel,
           if(total = 0, incidence_rel, casos * 100000.0::DOUBLE / total) AS incidence_100k,
           [{'name': n, 'value': nullif(substr([e FOR e IN extras IF starts_with(e, n || '=')][1], length(n) + 2), '')}
            FOR n IN names] AS extras
    FROM good JOIN municipal_census USING (codigo), header
), first_row AS (SELECT (SELECT fecha FROM rates ORDER BY codigo, fecha NULLS LAST LIMIT 1) AS shown)
SELECT * EXCLUDE (shown), 'Covid Cases in Cantabria (' || coalesce(shown, '') || ')' AS title
FROM (
    FROM rates
    UNION ALL
    SELECT shown, '39000', 0, 0, 0, 0, 'Comunidad Campoo-Cabuerniga', 0, 0, 0, [{'name': n, 'value': '0'} FOR n IN names]
    FROM first_row, header
), first_row
