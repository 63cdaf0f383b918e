-- The newest municipal rows and the placeholder, once for each feature with their code.
-- uses: dated_snapshots, municipal_rates, placeholder_row, named_features
WITH newest AS (SELECT max(date) AS date FROM dated_snapshots SEMI JOIN municipal_census USING (codigo)),
     shown AS (SELECT * FROM municipal_rates WHERE fecha = (SELECT strftime(date, '%d/%m/%Y') FROM newest)
               UNION ALL SELECT * FROM placeholder_row)
SELECT (SELECT date FROM newest) AS snapshot_date, shown.*, feature_id, geometry_json
FROM shown JOIN named_features ON code = codigo
