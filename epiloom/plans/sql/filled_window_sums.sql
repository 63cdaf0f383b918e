-- uses: window_sums
SELECT province_id, date, coalesce(cases_7, 0) AS cases_7, coalesce(cases_14, 0) AS cases_14 FROM window_sums
