-- uses: province_incidence
WITH weeks AS (
    SELECT province_id, date, (sum(cases_new) OVER (days ROWS 6 PRECEDING))::BIGINT AS cases_week,
           (sum(cases_new) OVER (days ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING))::BIGINT AS cases_week_before
    FROM province_incidence WINDOW days AS (PARTITION BY province_id ORDER BY date)
    QUALIFY count(*) OVER (days RANGE INTERVAL 13 DAY PRECEDING) = 14
)
SELECT *, if(cases_week > 0 AND cases_week_before > 0, cases_week / cases_week_before, NULL) AS ratio,
       7 * ln(2) / ln(nullif(ratio, 1)) AS doubling_days,
       ['falling', 'flat', 'rising'][2 + sign(cases_week - cases_week_before)] AS trend
FROM weeks
