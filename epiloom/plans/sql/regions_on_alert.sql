-- uses: province_incidence
SELECT * FROM province_incidence QUALIFY max(incidence_14) OVER (PARTITION BY region_id) >= 250
