-- uses: region_weekly
SELECT * FROM region_weekly WHERE cases_new IS NOT NULL
