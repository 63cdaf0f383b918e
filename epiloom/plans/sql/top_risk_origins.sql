-- uses: loaded_trips
WITH loads AS (
    SELECT destination, date + (7 - isodow(date))::INT AS week_end, origin, sum(flux * incidence_14) AS amount
    FROM loaded_trips GROUP BY 1, 2, 3 HAVING amount > 0
)
SELECT destination, week_end, (row_number() OVER (w ORDER BY amount DESC, origin))::INT AS risk_rank, origin,
       amount / 100000 AS imported_cases, amount / sum(amount) OVER w AS share
FROM loads WINDOW w AS (PARTITION BY destination, week_end) QUALIFY risk_rank <= 3
