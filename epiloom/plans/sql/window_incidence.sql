-- uses: province_incidence
SELECT province_id, date, cases_new, incidence_7, incidence_14 FROM province_incidence
