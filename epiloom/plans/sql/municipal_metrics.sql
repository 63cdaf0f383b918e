-- uses: municipal_incidence
SELECT fecha, codigo,
       unnest(['Activos', 'Curados', 'Casos', 'Fallecidos', 'incidence rel', 'incidence 100k']) AS metric,
       unnest([activos, curados, casos, fallecidos, incidence_rel, incidence_100k]) AS metric_value
FROM municipal_incidence
