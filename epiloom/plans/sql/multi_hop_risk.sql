-- uses: loaded_trips, province_incidence
WITH RECURSIVE scores (province_id, date, incidence_14, hops, score) AS (
    SELECT province_id, date, incidence_14, 0, incidence_14::DOUBLE FROM province_incidence
    UNION ALL
    SELECT s.province_id, s.date, s.incidence_14, s.hops + 1,
           s.incidence_14 / 2 + coalesce(sum(flux * o.score) / sum(flux), s.incidence_14) / 2
    FROM scores s JOIN provinces ON id_provincia = s.province_id
    LEFT JOIN (FROM loaded_trips WHERE flux > 0) t ON t.destination = provincia AND t.date = s.date
    LEFT JOIN scores o ON o.province_id = t.origin_id AND o.date = s.date
    WHERE s.hops < 5 GROUP BY s.province_id, s.date, s.incidence_14, s.hops
)
SELECT province_id, date, incidence_14, max(score) FILTER (hops = 1) AS direct_risk,
       max(score) FILTER (hops = 5) AS network_risk
FROM scores GROUP BY ALL
