-- uses: paired_trips
WITH RECURSIVE fitted AS (
    SELECT date, origin, destination, survey_flux, main_flux, survey_flux AS calibrated_flux, 0 AS step
    FROM paired_trips WHERE origin <> destination AND main_flux > 0 AND survey_flux > 0
    UNION ALL
    SELECT date, origin, destination, survey_flux, main_flux,
           calibrated_flux * sum(main_flux) OVER margin / sum(calibrated_flux) OVER margin, step + 1
    FROM fitted WHERE step < 20 WINDOW margin AS (PARTITION BY date, if(step % 2 = 0, origin, destination))
)
SELECT * EXCLUDE (step) FROM fitted WHERE step = 20
