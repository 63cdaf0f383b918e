-- uses: trips_by_name, province_incidence
SELECT t.date, t.destination AS province, origin, max(flux) FILTER (NOT isnan(flux)) AS flux,
       incidence_14 AS origin_incidence_14, incidence_7 AS origin_incidence_7
FROM trips_by_name t JOIN province_incidence p ON p.province = t.origin AND p.date = t.date
WHERE origin <> destination GROUP BY 1, 2, 3, 5, 6
