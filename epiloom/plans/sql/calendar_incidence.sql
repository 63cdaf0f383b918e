-- uses: province_incidence, clean_population
WITH calendar AS (
    SELECT province_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM province_incidence GROUP BY province_id
), filled AS (
    SELECT province_id, date, p.cases_new IS NOT NULL AS reported, coalesce(p.cases_new, 0) AS cases_new, population
    FROM calendar JOIN clean_population USING (province_id) LEFT JOIN province_incidence p USING (province_id, date)
)
SELECT province_id, date, reported, cases_new,
       if(row_number() OVER days < 7, 0, round_even(
           (sum(cases_new) OVER (days ROWS 6 PRECEDING))::DOUBLE / population * 100000, 0))::BIGINT AS incidence_7,
       if(row_number() OVER days < 14, 0, round_even(
           (sum(cases_new) OVER (days ROWS 13 PRECEDING))::DOUBLE / population * 100000, 0))::BIGINT AS incidence_14,
       count(*) FILTER (reported) OVER (days ROWS 13 PRECEDING) AS days_reported_14
FROM filled WINDOW days AS (PARTITION BY province_id ORDER BY date)
