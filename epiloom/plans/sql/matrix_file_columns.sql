-- uses: mobility_matrix_csv
SELECT region_id, column_no + unnest([0, 1, 2]) AS column_no, origin,
       unnest(['flux', 'incidence 14', 'incidence 7']) AS measure
FROM (SELECT DISTINCT region_id, column_no, origin FROM mobility_matrix_csv)
