SELECT * FROM daily_cases LEFT JOIN province_codes USING (code)
