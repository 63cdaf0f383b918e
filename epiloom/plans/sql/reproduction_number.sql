-- uses: calendar_incidence
WITH density AS (
    SELECT delay::INT AS delay, pow(delay, pow(4.7 / 2.9, 2) - 1) * exp(-delay * 4.7 / pow(2.9, 2)) AS height
    FROM range(1, 15) AS delays (delay)
), windows AS (
    SELECT province_id, date, (sum(greatest(0, cases_new)) OVER week)::BIGINT AS cases
    FROM calendar_incidence WINDOW week AS (PARTITION BY province_id ORDER BY date ROWS 6 PRECEDING)
    QUALIFY count(*) OVER week = 7
), attributed AS (
    SELECT w.province_id, w.date, w.cases, sum(height * earlier.cases) / sum(height) AS infectious
    FROM windows w JOIN windows earlier USING (province_id) JOIN density ON delay = w.date - earlier.date
    GROUP BY 1, 2, 3 HAVING count(*) = 14
)
SELECT province_id, date, cases, (cases + 1) / (infectious + 0.2) AS r,
       r * pow(1 - 1 / (9 * (cases + 1)) - 1.96 / (3 * sqrt(cases + 1)), 3) AS r_lower,
       r * pow(1 - 1 / (9 * (cases + 1)) + 1.96 / (3 * sqrt(cases + 1)), 3) AS r_upper
FROM attributed WHERE infectious > 0
