-- uses: province_incidence
SELECT province_id, region_id, date,
       unnest(['cases new (pcr)', 'cases acc (pcr)', 'cases inc (pcr)', 'incidence 7', 'incidence 14']) AS metric,
       unnest([cases_new, cases_acc, cases_inc, incidence_7, incidence_14]) AS metric_value
FROM province_incidence
