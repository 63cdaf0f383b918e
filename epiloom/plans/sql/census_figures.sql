-- The census rows whose province id and figure can be read.
SELECT regexp_extract(provincias, '^\s*(\S+)', 1)::BIGINT AS province_id, sexo, periodo,
       replace(total, '.', '')::BIGINT AS figure
FROM province_census
WHERE regexp_full_match(regexp_extract(provincias, '^\s*(\S+)', 1), '\d{1,18}')
  AND regexp_full_match(replace(total, '.', ''), '\d{1,18}')
