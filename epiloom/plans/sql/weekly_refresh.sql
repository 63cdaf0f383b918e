-- uses: revised_feed, known_codes, clean_population
WITH case_feed AS (FROM revised_feed) SELECT * FROM (${panel_of_feed})
