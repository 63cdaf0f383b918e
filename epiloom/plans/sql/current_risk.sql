-- The values of the province risk map, without its shapes.
-- uses: province_incidence, import_risk, usable_features
WITH mapped AS (SELECT DISTINCT code[:-4]::BIGINT AS province_id FROM usable_features WHERE code SIMILAR TO '\d{4,18}'),
     reports AS (
    SELECT province_id, max(date) AS incidence_date, arg_max(incidence_14, date) AS incidence_14
    FROM province_incidence GROUP BY province_id
), imports AS (
    SELECT destination, max(date) AS risk_date, arg_max(risk_100k, date) AS risk_100k FROM import_risk GROUP BY 1
)
SELECT province_id, provincia AS province, incidence_date, incidence_14,
       list_sum([(incidence_14 >= t)::INT FOR t IN [25, 50, 150, 250]])::INT AS alert_level, risk_date, risk_100k
FROM mapped JOIN provinces ON id_provincia = province_id
LEFT JOIN reports USING (province_id) LEFT JOIN imports ON destination = provincia
