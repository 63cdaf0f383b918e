-- Boundaries with the code and name that their properties hold as JSON strings.
WITH readable AS (SELECT *, if(json_valid(properties_json), properties_json, NULL) AS doc FROM municipal_boundaries)
SELECT feature_id, geometry_json,
       if(json_type(doc, '$.COD_INE') = 'VARCHAR', json_extract_string(doc, '$.COD_INE'), NULL) AS code,
       if(json_type(doc, '$.NOMBRE') = 'VARCHAR', json_extract_string(doc, '$.NOMBRE'), NULL) AS area_name
FROM readable
