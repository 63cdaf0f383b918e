-- uses: province_reports
SELECT province_id, date, coalesce(sum(COLUMNS('^(total|pcr|ac|ag|elisa|unk)$')), 0)::BIGINT AS "\1"
FROM province_reports GROUP BY province_id, date
