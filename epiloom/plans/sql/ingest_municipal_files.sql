-- uses: landed_fields
WITH bound AS (
    SELECT *, [list_position(header, name)
               FOR name IN ['Fecha', 'Codigo', 'Municipio', 'Activos', 'Curados', 'Casos', 'Fallecidos']] AS places,
           [cells[place] FOR place IN places] AS picked
    FROM landed_fields WHERE file_name LIKE 'municipal/%'
), judged AS (
    SELECT *, CASE WHEN list_count(places) < 7 THEN 'bad_header'
                   WHEN len(cells) IS DISTINCT FROM len(header) THEN 'bad_shape'
                   WHEN len([n FOR n IN picked[4:7] IF n IS NOT NULL
                             AND (NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS BIGINT) IS NULL)]) > 0
                       THEN 'bad_number'
                   ELSE 'ok' END AS status,
           [header[i] || '=' || coalesce(cells[i], '')
            FOR i IN generate_series(1, len(header)) IF NOT list_contains(places, i)] AS rest
    FROM bound
)
SELECT file_name, line_no, status, good[1] AS fecha, good[2] AS codigo, good[3] AS municipio,
       good[4]::BIGINT AS activos, good[5]::BIGINT AS curados, good[6]::BIGINT AS casos,
       good[7]::BIGINT AS fallecidos, if(status = 'ok', rest, NULL) AS extras
FROM (SELECT *, if(status = 'ok', picked, NULL) AS good FROM judged)
