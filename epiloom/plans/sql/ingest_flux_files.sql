-- uses: landed_fields
WITH bound AS (
    SELECT *, ['province origin', 'province id origin', 'province destination', 'province id destination', 'flux']
               AS wanted,
           [cells[list_position(header, name)] FOR name IN wanted] AS picked
    FROM landed_fields WHERE file_name LIKE 'flux/%'
), judged AS (
    SELECT *, CASE WHEN list_has_all(header, wanted) IS NOT TRUE THEN 'bad_header'
                   WHEN len(cells) IS DISTINCT FROM len(header) THEN 'bad_shape'
                   WHEN date_1 IS NULL THEN 'bad_date'
                   WHEN NOT regexp_full_match(picked[5], '-?\d+(\.\d+)?')
                     OR len([n FOR n IN [picked[2], picked[4]] IF n IS NOT NULL
                             AND (NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS BIGINT) IS NULL)]) > 0
                       THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM bound
)
SELECT file_name, line_no, status, if(status = 'ok', date_1, NULL) AS date, good[1] AS origin,
       good[2]::BIGINT AS origin_id, good[3] AS destination, good[4]::BIGINT AS destination_id, good[5]::DOUBLE AS flux
FROM (SELECT *, if(status = 'ok', picked, NULL) AS good FROM judged)
