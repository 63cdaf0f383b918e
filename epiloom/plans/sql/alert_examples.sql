-- The held-out rows of the alert model.
-- uses: province_incidence
SELECT p.province_id, p.date, p.incidence_14, max(later.incidence_14) >= 250 AS reached
FROM province_incidence p
JOIN province_incidence later ON later.province_id = p.province_id AND later.date BETWEEN p.date + 1 AND p.date + 14
WHERE p.incidence_14 < 250 AND p.date >= (SELECT max(date) - 42 FROM province_incidence)
GROUP BY 1, 2, 3 HAVING max(later.date) = p.date + 14
