-- The features with a usable geometry, as a list of polygons.
-- uses: named_features
WITH readable AS (SELECT *, if(json_valid(geometry_json), geometry_json, NULL) AS doc FROM named_features),
     typed AS (
    SELECT feature_id, code, json_extract_string(doc, '$.type') AS geometry_type,
           json_extract(doc, '$.coordinates') AS raw,
           CASE geometry_type WHEN 'Polygon' THEN [TRY_CAST(raw AS DOUBLE[][][])]
                              WHEN 'MultiPolygon' THEN TRY_CAST(raw AS DOUBLE[][][][]) END AS polygons
    FROM readable
)
SELECT * EXCLUDE (raw) FROM typed
WHERE len(polygons) > 0 AND regexp_full_match(raw::VARCHAR, '[-+.,eE\d\[\]]+')
  AND list_bool_and([coalesce(len(polygon) > 0, false) FOR polygon IN polygons])
  AND list_bool_and([coalesce(len(ring) >= 4 AND ring[1] = ring[-1], false) FOR ring IN flatten(polygons)])
  AND list_bool_and([coalesce(len(p) = 2 AND list_count(p) = 2, false) FOR p IN flatten(flatten(polygons))])
