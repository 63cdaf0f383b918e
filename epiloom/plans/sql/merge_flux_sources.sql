-- uses: paired_trips
WITH factors AS (
    SELECT origin, sum(main_flux) / nullif(sum(survey_flux), 0) AS factor
    FROM paired_trips WHERE main_flux IS NOT NULL AND survey_flux IS NOT NULL GROUP BY origin
)
SELECT p.*, coalesce(main_flux, survey_flux * coalesce(factor, 1)) AS flux,
       if(main_flux IS NULL, 'survey', 'main') AS source
FROM paired_trips p LEFT JOIN factors USING (origin)
