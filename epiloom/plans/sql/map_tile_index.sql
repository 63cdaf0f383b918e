-- uses: boundary_features, municipal_latest
WITH boxes AS (
    SELECT code, unnest([6, 7, 8, 9]) AS zoom, [(lon + 180) / 360 FOR lon IN [min_lon, max_lon]]
           || [(1 - asinh(tan(radians(least(85, greatest(-85, lat))))) / pi()) / 2 FOR lat IN [max_lat, min_lat]] AS box
    FROM boundary_features WHERE usable AND code IS NOT NULL
), spans AS (SELECT *, [least(2 ^ zoom - 1, greatest(0, floor(edge * 2 ^ zoom)))::INT FOR edge IN box] AS t FROM boxes),
   strips AS (SELECT *, unnest(generate_series(t[1], t[2]))::INT AS tile_x FROM spans),
   tiles AS (SELECT *, unnest(generate_series(t[3], t[4]))::INT AS tile_y FROM strips)
SELECT zoom, tile_x, tile_y, count(*) AS n_features, count(DISTINCT code) AS n_areas,
       max(incidence_100k) AS max_incidence
FROM tiles LEFT JOIN municipal_latest ON codigo = code GROUP BY ALL
