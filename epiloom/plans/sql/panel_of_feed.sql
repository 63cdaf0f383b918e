-- The province panel of whichever case_feed (code, date, pcr) the including statement defines.
WITH daily AS (
    SELECT province_id, date, sum(coalesce(pcr, 0))::BIGINT AS cases_new
    FROM case_feed JOIN known_codes USING (code) WHERE date IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT *, row_number() OVER days AS n, (sum(cases_new) OVER days)::BIGINT AS cases_acc,
           sum(cases_new) OVER (days ROWS 6 PRECEDING) AS cases_7,
           sum(cases_new) OVER (days ROWS 13 PRECEDING) AS cases_14
    FROM daily WINDOW days AS (PARTITION BY province_id ORDER BY date)
)
SELECT province_id, provincia AS province, id_auto AS region_id, autonomia AS region, date, cases_new, cases_acc,
       CASE WHEN n = 1 OR cases_new = 0 THEN 0
            WHEN cases_acc = cases_new THEN sign(cases_acc) * 'inf'::DOUBLE
            ELSE (cases_acc / (cases_acc - cases_new) - 1) * 100 END AS cases_inc,
       if(n < 7, 0, round_even(cases_7::DOUBLE / population * 100000, 0))::BIGINT AS incidence_7,
       if(n < 14, 0, round_even(cases_14::DOUBLE / population * 100000, 0))::BIGINT AS incidence_14
FROM summed JOIN clean_population USING (province_id) JOIN provinces ON id_provincia = province_id
WHERE population > 0
