-- The distinct revisions that have a code and a real date.
SELECT DISTINCT *, TRY_CAST(case_date AS DATE) AS date
FROM case_revisions
WHERE code IS NOT NULL AND regexp_full_match(case_date, '\d{4}-\d{2}-\d{2}') AND case_date >= '0001'
  AND TRY_CAST(case_date AS DATE) IS NOT NULL
