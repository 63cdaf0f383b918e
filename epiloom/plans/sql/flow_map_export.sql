-- uses: clean_trips
WITH located AS (
    SELECT provincia, province_id, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
                                    sin(radians(lat))] AS point
    FROM provinces JOIN province_locations ON province_id = id_provincia
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT isnan(lat + lon)
)
SELECT date + (7 - isodow(date))::INT AS week_end, o.province_id AS origin_id, d.province_id AS destination_id,
       sum(flux) AS flux, count(*) AS n_days,
       min(2 * 6371 * asin(least(1, list_distance(o.point, d.point) / 2))) AS distance_km
FROM clean_trips JOIN located o ON o.provincia = origin JOIN located d ON d.provincia = destination
WHERE NOT internal GROUP BY 1, 2, 3
