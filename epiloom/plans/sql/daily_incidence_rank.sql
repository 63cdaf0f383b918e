-- uses: province_incidence
WITH ranked AS (
    SELECT province_id, date, incidence_14,
           rank() OVER (PARTITION BY date ORDER BY incidence_14 DESC) AS national_rank,
           rank() OVER (PARTITION BY date, region_id ORDER BY incidence_14 DESC) AS region_rank
    FROM province_incidence
)
SELECT r.*, b.national_rank - r.national_rank AS places_risen
FROM ranked r LEFT JOIN ranked b ON b.province_id = r.province_id AND b.date = r.date - 7
