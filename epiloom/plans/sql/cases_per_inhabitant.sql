-- uses: municipal_rates
SELECT fecha, codigo, casos, population, incidence_rel FROM municipal_rates
