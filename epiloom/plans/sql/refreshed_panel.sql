-- The panel of the revised feed with the delivered case lines added.
-- uses: revised_feed, ingest_case_files, known_codes, clean_population
WITH case_feed AS (FROM revised_feed UNION ALL SELECT code, date, pcr FROM ingest_case_files) FROM (${panel_of_feed})
