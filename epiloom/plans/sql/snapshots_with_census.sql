-- uses: municipal_rates
SELECT codigo, * EXCLUDE (codigo, incidence_rel, incidence_100k) FROM municipal_rates
