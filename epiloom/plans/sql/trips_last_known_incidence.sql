-- uses: clean_trips, province_incidence
WITH matched AS (
    SELECT t.*, if(t.date - p.date <= 14, p.date, NULL) AS incidence_date
    FROM clean_trips t ASOF LEFT JOIN province_incidence p ON p.province = t.origin AND t.date >= p.date
    WHERE NOT internal
)
SELECT m.date, origin, destination, flux, incidence_date, (m.date - incidence_date)::INT AS age_days,
       incidence_14, incidence_7
FROM matched m LEFT JOIN province_incidence p ON p.province = origin AND p.date = incidence_date
