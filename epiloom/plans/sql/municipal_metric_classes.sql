-- uses: municipal_latest
WITH stacked AS (
    SELECT codigo, unnest(['Activos', 'Curados', 'Casos', 'Fallecidos', 'incidence rel', 'incidence 100k']) AS metric,
           unnest([activos, curados, casos, fallecidos, if(population > 0, casos / population, NULL), incidence_100k])
               AS metric_value
    FROM municipal_latest
)
SELECT *, CASE WHEN metric_value IS NOT NULL THEN
              1 + 7 * (rank() OVER (PARTITION BY metric ORDER BY metric_value NULLS LAST) - 1)
                  // count(metric_value) OVER (PARTITION BY metric) END::INT AS colour_class
FROM stacked
