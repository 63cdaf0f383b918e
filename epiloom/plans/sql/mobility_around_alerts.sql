-- uses: clean_trips, province_incidence
WITH alerts AS (
    SELECT province_id, province, date AS alert_date FROM province_incidence
    QUALIFY incidence_14 >= 250 AND lag(incidence_14) OVER (PARTITION BY province_id ORDER BY date) < 250
), outflows AS (SELECT origin, date, sum(flux) AS outflow FROM clean_trips WHERE NOT internal GROUP BY 1, 2)
SELECT province_id, alert_date, count(*) FILTER (date < alert_date) AS days_before,
       avg(outflow) FILTER (date < alert_date) AS mean_before, count(*) FILTER (date > alert_date) AS days_after,
       avg(outflow) FILTER (date > alert_date) AS mean_after, mean_after / nullif(mean_before, 0) AS ratio
FROM alerts LEFT JOIN outflows ON origin = province AND date BETWEEN alert_date - 14 AND alert_date + 14
GROUP BY province_id, alert_date
