-- Every snapshot row of a known municipality with its rates.
WITH divided AS (
    SELECT fecha, codigo, activos, curados, casos, fallecidos, municio AS municipality, total AS population,
           CASE WHEN total = 0 AND casos <> 0 THEN sign(casos) * 'inf'::DOUBLE END AS unbounded
    FROM municipal_cases JOIN municipal_census USING (codigo)
)
SELECT * EXCLUDE (unbounded), coalesce(unbounded, casos / nullif(population, 0)) AS incidence_rel,
       coalesce(unbounded, casos * 100000 / nullif(population, 0)) AS incidence_100k
FROM divided
