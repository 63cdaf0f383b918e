-- uses: clean_trips
WITH arrivals AS (
    SELECT destination AS place, date, sum(flux) AS arrived, count(*) AS n_in
    FROM clean_trips WHERE NOT internal GROUP BY 1, 2
), departures AS (
    SELECT origin AS place, date, sum(flux) FILTER (NOT internal) AS departed, sum(flux) FILTER (internal) AS stayed,
           count(*) FILTER (NOT internal) AS n_out
    FROM clean_trips GROUP BY 1, 2
)
SELECT place, date, coalesce(arrived, 0) AS inflow, coalesce(departed, 0) AS outflow,
       coalesce(stayed, 0) AS internal_flux, coalesce(n_in, 0) AS n_origins, coalesce(n_out, 0) AS n_destinations,
       inflow - outflow AS net_inflow, internal_flux / nullif(internal_flux + outflow, 0) AS containment
FROM arrivals FULL JOIN departures USING (place, date)
