-- Municipal rows with their date, which is null unless the text is a real dd/MM/yyyy date.
SELECT *, CASE WHEN regexp_full_match(fecha, '\d{2}/\d{2}/\d{4}') THEN try_strptime(fecha, '%d/%m/%Y')::DATE END AS date
FROM municipal_cases
