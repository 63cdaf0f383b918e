-- uses: ring_steps
WITH rings AS (
    SELECT code, if(ring_no = 1, 1, -1) * abs(sum(twice)) / 2 AS area,
           sum((a[1] + b[1]) * twice) / nullif(3 * sum(twice), 0) AS lon,
           sum((a[2] + b[2]) * twice) / nullif(3 * sum(twice), 0) AS lat
    FROM (SELECT *, a[1] * b[2] - b[1] * a[2] AS twice FROM ring_steps) GROUP BY code, feature_id, polygon_no, ring_no
), shapes AS (
    SELECT code, if(sum(area) > 0, sum(area), NULL) AS whole, sum(area * lon) / whole AS centre_lon,
           sum(area * lat) / whole AS centre_lat
    FROM rings GROUP BY code
)
SELECT code, centre_lon, centre_lat, whole * 111.195 * 111.195 * cos(radians(centre_lat)) AS area_km2,
       total AS population, total / nullif(area_km2, 0) AS density
FROM shapes LEFT JOIN municipal_census ON codigo = code
