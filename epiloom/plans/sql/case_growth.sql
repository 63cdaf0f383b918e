-- uses: running_cases
SELECT province_id, date, cases_acc,
       CASE WHEN previous IS NULL OR previous = cases_acc THEN 0 WHEN previous = 0 THEN sign(cases_acc) * 'inf'::DOUBLE
            ELSE (cases_acc / previous - 1) * 100 END AS cases_inc
FROM (SELECT *, lag(cases_acc) OVER (PARTITION BY province_id ORDER BY date) AS previous FROM running_cases)
