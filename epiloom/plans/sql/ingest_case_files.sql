-- uses: landed_fields
WITH judged AS (
    SELECT *, CASE WHEN len(cells) IS DISTINCT FROM 8 THEN 'bad_shape'
                   WHEN date_2 IS NULL THEN 'bad_date'
                   WHEN len([n FOR n IN cells[3:8] IF n IS NOT NULL
                             AND (NOT regexp_full_match(n, '-?\d+') OR TRY_CAST(n AS BIGINT) IS NULL)]) > 0
                       THEN 'bad_number'
                   ELSE 'ok' END AS status
    FROM landed_fields WHERE file_name LIKE 'cases/%'
)
SELECT file_name, line_no, status, good[1] AS code, good[2]::DATE AS date, good[3]::BIGINT AS total,
       good[4]::BIGINT AS pcr, good[5]::BIGINT AS ac, good[6]::BIGINT AS ag, good[7]::BIGINT AS elisa,
       good[8]::BIGINT AS unk
FROM (SELECT *, if(status = 'ok', cells, NULL) AS good FROM judged)
