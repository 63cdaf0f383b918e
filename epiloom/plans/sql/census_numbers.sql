SELECT total, TRY_CAST(regexp_extract(replace(total, '.', ''), '^\d{1,18}$') AS BIGINT) AS inhabitants
FROM province_census
