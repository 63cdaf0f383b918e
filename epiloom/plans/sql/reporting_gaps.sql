-- uses: province_reports
WITH period AS (SELECT min(date) AS first_day, max(date) AS last_day FROM province_reports),
     calendar AS (
    SELECT id_provincia AS province_id,
           unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM period))::DATE AS date
    FROM provinces
), missed AS (
    SELECT *, date - (row_number() OVER (PARTITION BY province_id ORDER BY date))::INT AS run
    FROM calendar ANTI JOIN province_reports USING (province_id, date)
), gaps AS (
    SELECT province_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
    FROM missed GROUP BY province_id, run
)
SELECT *, (SELECT CASE WHEN gap_start = first_day AND gap_end = last_day THEN 'never'
                       WHEN gap_start = first_day THEN 'leading' WHEN gap_end = last_day THEN 'trailing'
                       ELSE 'inner' END FROM period) AS kind
FROM gaps
