-- uses: named_features, usable_features
SELECT feature_id, n.code, area_name, polygons IS NOT NULL AS usable, geometry_type, len(polygons) AS n_polygons,
       len(flatten(polygons)) - len(polygons) AS n_holes, len(points) AS n_positions,
       list_min([p[1] FOR p IN points]) AS min_lon, list_min([p[2] FOR p IN points]) AS min_lat,
       list_max([p[1] FOR p IN points]) AS max_lon, list_max([p[2] FOR p IN points]) AS max_lat
FROM named_features n LEFT JOIN (SELECT *, flatten(flatten(polygons)) AS points FROM usable_features) USING (feature_id)
