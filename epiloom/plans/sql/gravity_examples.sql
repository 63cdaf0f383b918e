-- The logarithms that the gravity model relates.
-- uses: flow_map_export, clean_population
SELECT week_end, ln(flux) AS flux, ln(o.population) AS origin, ln(d.population) AS destination,
       ln(distance_km) AS distance
FROM flow_map_export
JOIN clean_population o ON o.province_id = origin_id JOIN clean_population d ON d.province_id = destination_id
WHERE flux > 0 AND distance_km > 0.001 AND o.population > 0 AND d.population > 0
