SELECT * REPLACE (if(code = 'NC', 'NA', code) AS code) FROM daily_cases
