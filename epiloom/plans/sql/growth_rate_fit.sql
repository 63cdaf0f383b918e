-- uses: province_incidence
WITH weeks AS (SELECT DISTINCT province_id, date + (7 - isodow(date))::INT AS week_end FROM province_incidence),
     points AS (
    SELECT province_id, week_end, date - week_end AS t, ln(1 + greatest(0, cases_new)) AS y
    FROM weeks JOIN province_incidence USING (province_id) WHERE date BETWEEN week_end - 20 AND week_end
)
SELECT province_id, week_end, count(*) AS n_days, exp(regr_slope(y, t)) AS daily_factor,
       exp(regr_intercept(y, t)) AS level_now, exp(regr_intercept(y, t) + 7 * regr_slope(y, t)) AS level_next_week
FROM points GROUP BY province_id, week_end HAVING count(*) >= 10
