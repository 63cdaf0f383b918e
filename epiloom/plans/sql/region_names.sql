-- uses: region_weekly
SELECT DISTINCT region_id, region FROM region_weekly
