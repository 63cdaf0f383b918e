-- uses: dated_cases
SELECT code, date, pcr FROM dated_cases WHERE code IS NOT NULL AND date IS NOT NULL
