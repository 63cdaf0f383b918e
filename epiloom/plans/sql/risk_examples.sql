-- The outcome and terms of the risk factor model.
-- uses: import_risk, province_incidence, clean_population
SELECT greatest(0, sum(cases_new))::BIGINT AS outcome, 1 AS intercept, ln(1 + greatest(0, own_incidence)) AS own,
       ln(1 + greatest(0, risk_100k)) AS imported, ln(population / 100000) AS size
FROM import_risk r
JOIN province_incidence later ON later.province = r.destination AND later.date BETWEEN r.date + 1 AND r.date + 7
JOIN clean_population USING (province_id)
WHERE isodow(r.date) = 7 AND own_incidence IS NOT NULL
GROUP BY r.destination, r.date, own_incidence, risk_100k, population HAVING count(*) = 7
