-- The clean flux of every trip in either mobility source.
-- uses: clean_trips
WITH second AS (
    SELECT trip_date AS date, province_origin AS origin, province_destination AS destination, max(flux) AS flux
    FROM survey_flux
    WHERE trip_date || province_origin || province_destination IS NOT NULL AND flux >= 0 AND isfinite(flux)
    GROUP BY 1, 2, 3
)
SELECT date, origin, destination, m.flux AS main_flux, s.flux AS survey_flux
FROM clean_trips m FULL JOIN second s USING (date, origin, destination)
