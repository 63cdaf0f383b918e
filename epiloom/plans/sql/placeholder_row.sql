-- uses: municipal_rates
SELECT (SELECT fecha FROM municipal_rates ORDER BY codigo, fecha NULLS LAST LIMIT 1) AS fecha, '39000' AS codigo,
       0 AS activos, 0 AS curados, 0 AS casos, 0 AS fallecidos, 'Comunidad Campoo-Cabuerniga' AS municipality,
       0 AS population, 0 AS incidence_rel, 0 AS incidence_100k
