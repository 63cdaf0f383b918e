-- Each non-empty landed line with its fields (null if a quote is left open) and its file's header.
WITH lines AS (
    SELECT file_name, line_no, if(file_name LIKE 'municipal/%', ';', ',') AS sep,
           regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS line,
           '("(?:[^"]|"")*"|[^"' || sep || '][^' || sep || ']*|)' || sep AS field
    FROM landed_lines
), cut AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || sep, '(?:' || field || ')+') THEN
               [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(line || sep, field, 1)] END AS cells
    FROM lines WHERE line <> ''
)
SELECT l.file_name, l.line_no, [nullif(cell, '') FOR cell IN l.cells] AS cells, h.cells AS header,
       CASE WHEN regexp_full_match(l.cells[1], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(l.cells[1] AS DATE) END AS date_1,
       CASE WHEN regexp_full_match(l.cells[2], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(l.cells[2] AS DATE) END AS date_2
FROM cut l LEFT JOIN cut h ON h.file_name = l.file_name AND h.line_no = 1
WHERE l.line_no > 1
