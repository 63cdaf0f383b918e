-- uses: province_incidence
WITH peaks AS (
    SELECT province_id, row_number() OVER w AS wave_no, date AS peak_date, incidence_14 AS peak_incidence,
           lag(date) OVER w AS previous_peak
    FROM province_incidence p
    WHERE incidence_14 >= 100 AND NOT EXISTS (
        FROM province_incidence o
        WHERE o.province_id = p.province_id AND abs(o.date - p.date) <= 21
          AND (o.incidence_14 > p.incidence_14 OR (o.incidence_14 = p.incidence_14 AND o.date < p.date)))
    WINDOW w AS (PARTITION BY province_id ORDER BY date)
)
SELECT k.province_id, wave_no, peak_date, peak_incidence, first(date ORDER BY incidence_14, date) AS trough_date,
       min(incidence_14) AS trough_incidence
FROM peaks k
LEFT JOIN province_incidence p ON p.province_id = k.province_id AND date > previous_peak AND date < peak_date
GROUP BY 1, 2, 3, 4
