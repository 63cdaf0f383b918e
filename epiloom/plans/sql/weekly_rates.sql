-- The values of each province's epidemic curve.
-- uses: daily_cases_with_population
SELECT province_id, date + (7 - isodow(date))::INT AS week_end, sum(cases_new) * 100000 / max(population) AS rate
FROM daily_cases_with_population GROUP BY 1, 2
