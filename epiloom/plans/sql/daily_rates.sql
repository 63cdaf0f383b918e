-- uses: daily_cases_with_population
SELECT province_id, date, round_even(cases_new / population * 100000, 0)::BIGINT AS incidence_1
FROM daily_cases_with_population
