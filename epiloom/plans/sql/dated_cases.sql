-- Case rows with their date, which is null unless the text is a real yyyy-MM-dd date.
SELECT *, CASE WHEN regexp_full_match(case_date, '\d{4}-\d{2}-\d{2}') AND case_date >= '0001'
               THEN TRY_CAST(case_date AS DATE) END AS date
FROM daily_cases
