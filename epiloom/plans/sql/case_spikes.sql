-- uses: province_incidence
WITH history AS (
    SELECT province_id, date, cases_new, median(cases_new::DOUBLE) OVER recent AS usual,
           list(cases_new) OVER recent AS counts, date - lag(date) OVER days - 1 AS days_missed
    FROM province_incidence
    WINDOW days AS (PARTITION BY province_id ORDER BY date),
           recent AS (PARTITION BY province_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
), spreads AS (SELECT *, list_median([abs(n - usual) FOR n IN counts]) AS spread FROM history WHERE len(counts) = 14)
SELECT province_id, date, cases_new, usual, spread, (cases_new - usual) / greatest(spread, 1) AS score, days_missed
FROM spreads WHERE abs(score) > 10
