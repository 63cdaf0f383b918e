-- uses: map_rows, region_weekly
WITH menu (chart, metric, position) AS (
    VALUES ('map', 'Activos', 1), ('map', 'Curados', 2), ('map', 'Casos', 3), ('map', 'Fallecidos', 4),
           ('map', 'incidence rel', 5), ('map', 'incidence 100k', 6),
           ('lines', 'cases new (pcr)', 1), ('lines', 'cases acc (pcr)', 2), ('lines', 'cases inc (pcr)', 3),
           ('lines', 'incidence 7', 4), ('lines', 'incidence 14', 5)
), drawn AS (
    SELECT 'map' AS chart, [activos, curados, casos, fallecidos, incidence_rel, incidence_100k] AS cells FROM map_rows
    UNION ALL SELECT 'lines', [cases_new, cases_acc, cases_inc, incidence_7, incidence_14] FROM region_weekly
)
SELECT chart, metric, metric IN ('incidence 100k', 'incidence 14') AS is_default, count(cells) AS n_points,
       count(cells) - count(*) FILTER (isfinite(cells[position])) AS n_undrawable,
       min(cells[position]) FILTER (isfinite(cells[position])) AS lowest,
       max(cells[position]) FILTER (isfinite(cells[position])) AS highest
FROM menu LEFT JOIN drawn USING (chart) GROUP BY chart, metric
