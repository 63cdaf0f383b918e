-- Clean trips between places with their origin's panel values of the same day.
-- uses: clean_trips, province_incidence
SELECT t.date, origin, destination, flux, p.province_id AS origin_id, p.cases_new, p.incidence_14
FROM clean_trips t JOIN province_incidence p ON p.province = t.origin AND p.date = t.date WHERE NOT internal
