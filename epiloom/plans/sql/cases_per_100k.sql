-- uses: municipal_rates
SELECT fecha, codigo, casos, population, incidence_100k FROM municipal_rates
