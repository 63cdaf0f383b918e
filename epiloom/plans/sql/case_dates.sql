-- uses: dated_cases
SELECT code, case_date, date FROM dated_cases
