-- uses: daily_pcr
SELECT province_id, provincia AS province, id_auto AS region_id, autonomia AS region, date, cases_new
FROM daily_pcr JOIN provinces ON id_provincia = province_id
