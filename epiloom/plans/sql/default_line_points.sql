-- uses: region_weekly
SELECT region_id, week_end, 'incidence 14' AS metric, incidence_14 AS metric_value FROM region_weekly
