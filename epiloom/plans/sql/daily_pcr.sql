-- uses: province_day_counts
SELECT province_id, date, pcr AS cases_new FROM province_day_counts
