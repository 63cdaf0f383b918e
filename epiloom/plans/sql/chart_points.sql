-- uses: region_weekly, municipal_metrics
SELECT region AS area,
       unnest(['cases new (pcr)', 'cases acc (pcr)', 'cases inc (pcr)', 'incidence 7', 'incidence 14']) AS metric,
       unnest([cases_new, cases_acc, cases_inc, incidence_7, incidence_14]) AS metric_value
FROM region_weekly
UNION ALL SELECT codigo, metric, metric_value FROM municipal_metrics
