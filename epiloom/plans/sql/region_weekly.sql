-- uses: province_incidence
WITH means AS (
    SELECT region_id, date + (7 - isodow(date))::INT AS week_end, avg(cases_new) AS cases_new,
           avg(cases_acc) AS cases_acc, nullif(sum(cases_inc) / count(*), 'nan'::DOUBLE) AS cases_inc,
           avg(incidence_7) AS incidence_7, avg(incidence_14) AS incidence_14
    FROM province_incidence GROUP BY 1, 2
), weeks AS (
    SELECT region_id, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM means GROUP BY region_id
), names AS (SELECT region_id, arg_min(region, province_id) AS region FROM province_incidence GROUP BY region_id)
SELECT * FROM names JOIN weeks USING (region_id) LEFT JOIN means USING (region_id, week_end)
