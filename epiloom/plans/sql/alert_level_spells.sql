-- uses: province_incidence
WITH levels AS (
    SELECT *, len([t FOR t IN [25, 50, 150, 250] IF incidence_14 >= t])::INT AS alert_level FROM province_incidence
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY date)
              - row_number() OVER (PARTITION BY province_id, alert_level ORDER BY date) AS run
    FROM levels
), spells AS (
    SELECT province_id, min(date) AS start_date, max(date) AS end_date, alert_level, count(*) AS n_rows,
           max(incidence_14) AS peak_incidence
    FROM runs GROUP BY province_id, alert_level, run
)
SELECT *, lag(alert_level) OVER w AS previous_level, lead(start_date) OVER w IS NULL AS ongoing
FROM spells WINDOW w AS (PARTITION BY province_id ORDER BY start_date)
