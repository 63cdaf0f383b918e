-- uses: clean_trips
WITH daily AS (SELECT origin, date, isodow(date) AS weekday, sum(flux) AS travellers FROM clean_trips GROUP BY 1, 2),
     usual AS (
    SELECT origin, weekday, median(travellers) AS baseline
    FROM daily WHERE date < (SELECT min(date) + 28 FROM clean_trips) GROUP BY 1, 2
)
SELECT origin, date, travellers, baseline, travellers * 100 / nullif(baseline, 0) AS index_pct
FROM daily LEFT JOIN usual USING (origin, weekday)
