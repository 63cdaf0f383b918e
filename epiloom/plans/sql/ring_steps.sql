-- Every step from a position of a ring to the next, different one, for the features that have a code.
-- uses: usable_features
WITH parts AS (
    SELECT feature_id, code, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings
    FROM usable_features WHERE code IS NOT NULL
), loops AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM parts),
   steps AS (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM loops)
SELECT *, least(a, b) AS low, greatest(a, b) AS high FROM steps WHERE a <> b
