-- uses: dated_cases, dated_snapshots, known_codes
WITH cases AS (
    SELECT 'daily_cases' AS table_name, count(*) AS n_checked,
           count(*) FILTER ((code IN (SELECT code FROM known_codes)) IS NOT TRUE) AS unknown_code,
           count(*) FILTER (date IS NULL) AS bad_case_date,
           count(*) FILTER (total + pcr + ac + ag + elisa + unk IS NULL) AS null_count,
           count(*) FILTER (least(total, pcr, ac, ag, elisa, unk) < 0) AS negative_count,
           count(*) FILTER (total <> pcr + ac + ag + elisa + unk) AS total_mismatch
    FROM dated_cases
), trips AS (
    SELECT 'province_flux' AS table_name, count(*) AS n_checked,
           count(*) FILTER (trip_date IS NULL) AS null_trip_date,
           count(*) FILTER ((province_origin IN (SELECT provincia FROM provinces)
               AND province_destination IN (SELECT provincia FROM provinces)) IS NOT TRUE) AS unknown_endpoint,
           count(*) FILTER ((flux >= 0 AND isfinite(flux)) IS NOT TRUE) AS bad_flux,
           count(*) FILTER (copy_no > 1 AND trip_date || province_origin || province_destination IS NOT NULL)
               AS repeated_trip
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_date, province_origin, province_destination) AS copy_no
          FROM province_flux)
), snapshots AS (
    SELECT 'municipal_cases' AS table_name, count(*) AS n_checked,
           count(*) FILTER ((codigo IN (SELECT codigo FROM municipal_census)) IS NOT TRUE) AS unknown_municipality,
           count(*) FILTER (date IS NULL) AS bad_fecha
    FROM dated_snapshots
), wide AS (FROM cases UNION ALL BY NAME FROM trips UNION ALL BY NAME FROM snapshots)
SELECT table_name, rule, n_checked, n_failed
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, n_checked)) INTO NAME rule VALUE n_failed)
