-- uses: neighbourhood_members
WITH around AS (
    SELECT centre, centre_100k AS rate, count(*) AS k, avg(incidence_100k) AS local_mean
    FROM neighbourhood_members GROUP BY 1, 2
), compared AS (
    SELECT *, count(*) OVER () AS n, avg(rate) OVER () AS m, stddev_pop(rate) OVER () AS s,
           min(rate) OVER () < max(rate) OVER () AS varied
    FROM around
)
SELECT centre AS codigo, k AS n_areas, local_mean,
       if(k < n AND varied, k * (local_mean - m) / (s * sqrt(k * (n - k) / (n - 1))), NULL) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS label
FROM compared
