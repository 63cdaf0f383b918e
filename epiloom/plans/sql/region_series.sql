-- uses: region_weekly
SELECT region_id, region, 'incidence 14' AS metric, count(*) AS n_weeks,
       list({week_end: week_end, value: incidence_14} ORDER BY week_end) AS points
FROM region_weekly GROUP BY region_id, region
