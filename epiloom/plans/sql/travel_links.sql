-- The ordered pairs of provinces with travel, with their weight and their origin's total weight.
-- uses: clean_trips
SELECT origin, destination, sum(flux) AS weight, sum(sum(flux)) OVER (PARTITION BY origin) AS outflow
FROM clean_trips
WHERE NOT internal AND origin IN (SELECT provincia FROM provinces) AND destination IN (SELECT provincia FROM provinces)
GROUP BY origin, destination HAVING sum(flux) > 0
