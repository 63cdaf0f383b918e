-- uses: province_incidence, clean_population
WITH members AS (
    SELECT *, unnest(['region', 'country']) AS level, unnest([region_id, 0]) AS area_id FROM province_incidence
), people AS (
    SELECT level, area_id, sum(population)::BIGINT AS population
    FROM (SELECT DISTINCT level, area_id, province_id FROM members) JOIN clean_population USING (province_id)
    GROUP BY 1, 2
), daily AS (
    SELECT level, area_id, date, count(*) AS n_reporting, sum(cases_new)::BIGINT AS cases_new
    FROM members GROUP BY 1, 2, 3
)
SELECT level, area_id, date, n_reporting, population, cases_new,
       (sum(cases_new) OVER fortnight)::BIGINT AS cases_14, cases_14 * 100000 / population AS incidence_14
FROM daily JOIN people USING (level, area_id)
WINDOW fortnight AS (PARTITION BY level, area_id ORDER BY date RANGE INTERVAL 13 DAY PRECEDING)
