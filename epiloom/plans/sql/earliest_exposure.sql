-- uses: clean_trips, province_incidence
WITH RECURSIVE outbreaks AS (
    SELECT province, min(date) AS outbreak_date FROM province_incidence WHERE incidence_14 >= 500 GROUP BY province
), carrying AS (
    FROM clean_trips WHERE flux >= 500 AND NOT internal AND destination IN (SELECT provincia FROM provinces)
), exposures (province, day) AS (
    SELECT * FROM outbreaks
    UNION SELECT destination, min(date) FROM exposures JOIN carrying ON origin = province AND date > day GROUP BY 1
)
SELECT province, min(day) AS exposed_on, outbreak_date, min(day) IS DISTINCT FROM outbreak_date AS by_travel
FROM exposures LEFT JOIN outbreaks USING (province) GROUP BY province, outbreak_date
