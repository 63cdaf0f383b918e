-- uses: province_incidence, ingest_case_files
WITH case_feed AS (SELECT code, date, pcr FROM dated_cases UNION ALL SELECT code, date, pcr FROM ingest_case_files)
SELECT n.*, o.cases_new IS NULL AS is_new
FROM (${panel_of_feed}) n LEFT JOIN province_incidence o USING (province_id, date)
