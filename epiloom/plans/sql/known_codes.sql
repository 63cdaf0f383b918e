-- The codes that lead to a listed province.
SELECT c.code, p.id_provincia AS province_id
FROM province_codes c JOIN provinces p ON p.provincia = c.province
