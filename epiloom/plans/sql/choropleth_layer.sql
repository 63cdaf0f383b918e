-- uses: map_rows
SELECT snapshot_date, codigo, feature_id, municipality AS label, incidence_100k AS metric_value, casos, geometry_json
FROM map_rows
