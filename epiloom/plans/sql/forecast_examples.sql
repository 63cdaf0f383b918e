-- The held-out rows of the incidence forecast.
-- uses: province_incidence
SELECT p.province_id, p.date, p.incidence_7 AS baseline, later.incidence_7 AS actual
FROM province_incidence p JOIN province_incidence later ON later.province_id = p.province_id AND later.date = p.date + 7
WHERE p.date >= (SELECT max(date) - 28 FROM province_incidence)
