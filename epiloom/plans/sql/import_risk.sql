-- uses: loaded_trips, province_incidence, clean_population
WITH imports AS (
    SELECT destination, date, count(*) AS n_origins, sum(flux) AS inflow,
           sum(flux * incidence_14) / 100000 AS imported_cases,
           sum(flux * incidence_14) / nullif(sum(flux), 0) AS origin_incidence
    FROM loaded_trips GROUP BY destination, date
)
SELECT i.*, p.incidence_14 AS own_incidence, imported_cases * 100000 / nullif(population, 0) AS risk_100k
FROM imports i LEFT JOIN province_incidence p ON p.province = i.destination AND p.date = i.date
LEFT JOIN provinces ON provincia = i.destination LEFT JOIN clean_population c ON c.province_id = id_provincia
