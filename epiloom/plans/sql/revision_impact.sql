-- uses: province_incidence, weekly_refresh
SELECT province_id, date,
       CASE WHEN o.cases_new IS NULL THEN 'added' WHEN n.cases_new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.cases_new AS old_cases, n.cases_new AS new_cases,
       o.incidence_14 AS old_incidence, n.incidence_14 AS new_incidence
FROM province_incidence o FULL JOIN weekly_refresh n USING (province_id, date)
WHERE o.cases_new IS DISTINCT FROM n.cases_new OR o.incidence_14 IS DISTINCT FROM n.incidence_14
