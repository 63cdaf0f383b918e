SELECT trip_date AS date, province_origin AS origin, province_destination AS destination, max(f.flux) AS flux,
       province_origin = province_destination AS internal, count(*) AS n_rows, count(DISTINCT f.flux) > 1 AS conflict
FROM province_flux f
WHERE trip_date IS NOT NULL AND province_origin IS NOT NULL AND province_destination IS NOT NULL
  AND f.flux >= 0 AND isfinite(f.flux)
GROUP BY trip_date, province_origin, province_destination
