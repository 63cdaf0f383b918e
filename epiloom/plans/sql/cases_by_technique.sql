-- uses: province_reports
WITH stacked AS (
    SELECT province_id, date, unnest(['total', 'pcr', 'ac', 'ag', 'elisa', 'unk']) AS technique,
           unnest([total, pcr, ac, ag, elisa, unk]) AS n, total
    FROM province_reports
), daily AS (
    SELECT province_id, date, technique, coalesce(sum(n), 0)::BIGINT AS cases_new, sum(total) AS total
    FROM stacked GROUP BY 1, 2, 3
), summed AS (
    SELECT *, (sum(cases_new) OVER days)::BIGINT AS cases_acc, row_number() OVER days AS n
    FROM daily WINDOW days AS (PARTITION BY province_id, technique ORDER BY date)
)
SELECT province_id, date, technique, cases_new, cases_acc,
       CASE WHEN n = 1 OR cases_new = 0 THEN 0 WHEN cases_acc = cases_new THEN sign(cases_acc) * 'inf'::DOUBLE
            ELSE (cases_acc / (cases_acc - cases_new) - 1) * 100 END AS cases_inc,
       cases_new / nullif(total, 0) AS share
FROM summed
