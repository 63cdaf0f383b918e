-- uses: travel_links
WITH RECURSIVE strong AS (
    SELECT unnest([origin, destination]) AS a, unnest([destination, origin]) AS b
    FROM travel_links WHERE 3 * weight >= outflow
), reach (province, other) AS (
    SELECT provincia, provincia FROM provinces UNION SELECT province, b FROM reach JOIN strong ON a = other
)
SELECT province, min(other) AS basin, count(*) AS basin_size FROM reach GROUP BY province
