-- uses: municipal_incidence, named_features
SELECT codigo, m.* EXCLUDE (codigo), feature_id, geometry_json
FROM municipal_incidence m JOIN named_features ON code = codigo
