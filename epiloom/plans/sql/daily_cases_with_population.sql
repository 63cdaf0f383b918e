-- uses: daily_pcr, clean_population
SELECT * FROM daily_pcr JOIN clean_population USING (province_id) WHERE population > 0
