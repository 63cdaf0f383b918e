SELECT provincias, TRY_CAST(regexp_extract(provincias, '^\s*(\d{1,18})(\s|$)', 1) AS BIGINT) AS province_id
FROM province_census
