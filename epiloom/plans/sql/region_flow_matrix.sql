-- uses: clean_trips
WITH flows AS (
    SELECT date + (7 - isodow(date))::INT AS week_end, o.id_auto AS origin_region_id,
           d.id_auto AS destination_region_id, sum(flux) AS flux, count(DISTINCT (origin, destination)) AS n_links
    FROM clean_trips JOIN provinces o ON o.provincia = origin JOIN provinces d ON d.provincia = destination
    WHERE NOT internal GROUP BY 1, 2, 3
)
SELECT f.*, f.flux / nullif(sum(f.flux) OVER (PARTITION BY f.week_end, f.origin_region_id), 0) AS outflow_share,
       b.flux AS flux_week_before
FROM flows f LEFT JOIN flows b ON b.week_end = f.week_end - 7 AND b.origin_region_id = f.origin_region_id
                              AND b.destination_region_id = f.destination_region_id
