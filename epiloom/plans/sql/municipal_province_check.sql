-- uses: municipal_new_cases, province_incidence
WITH sums AS (
    SELECT codigo[:-4]::BIGINT AS province_id, date, count(*) AS n_municipalities, sum(casos)::BIGINT AS municipal_casos
    FROM municipal_new_cases WHERE regexp_full_match(codigo, '\d{4,18}') GROUP BY 1, 2
)
SELECT s.*, p.date AS panel_date, p.cases_acc, municipal_casos - p.cases_acc AS difference
FROM sums s ASOF LEFT JOIN province_incidence p ON p.province_id = s.province_id AND s.date >= p.date
