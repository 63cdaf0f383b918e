-- The case rows that have a real date and belong to a province.
-- uses: dated_cases, known_codes
SELECT * FROM dated_cases JOIN known_codes USING (code) WHERE date IS NOT NULL
