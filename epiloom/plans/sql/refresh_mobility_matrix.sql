-- uses: mobility_incidence, refreshed_panel, ingest_flux_files
WITH all_trips AS (
    SELECT trip_date, province_origin, province_destination, flux FROM province_flux
    UNION ALL SELECT date, origin, destination, flux FROM ingest_flux_files
), updated AS (
    WITH province_incidence AS (FROM refreshed_panel), province_flux AS (FROM all_trips) FROM (${mobility_incidence})
)
SELECT n.*, if(o.province_id IS NULL, 'new', if(n IS DISTINCT FROM o, 'changed', 'same')) AS row_state
FROM updated n LEFT JOIN mobility_incidence o ON n.date = o.date AND n.province = o.province AND n.origin = o.origin
