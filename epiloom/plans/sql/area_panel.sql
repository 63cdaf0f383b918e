-- uses: province_incidence
SELECT * FROM province_incidence
WHERE region_id = (SELECT region_id FROM province_incidence GROUP BY 1 ORDER BY sum(cases_new) DESC, 1 LIMIT 1)
