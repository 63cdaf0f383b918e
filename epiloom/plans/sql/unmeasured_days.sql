-- The days on which a regular travel link has no visible flux.
-- uses: clean_trips
WITH visible AS (FROM clean_trips WHERE day(date) NOT IN (10, 20, 30)),
     calendars AS (
    SELECT origin, destination, avg(flux) AS baseline,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM clean_trips))::DATE AS date
    FROM visible GROUP BY origin, destination HAVING count(*) >= 30
)
SELECT date, origin, destination, flux AS actual, baseline
FROM calendars ANTI JOIN visible USING (date, origin, destination)
LEFT JOIN clean_trips USING (date, origin, destination)
