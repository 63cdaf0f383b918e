-- uses: trips_inside_places, province_incidence
SELECT p.date, province, province_id, region, region_id, cases_new, cases_acc, cases_inc, incidence_14, incidence_7,
       max(flux) FILTER (NOT isnan(flux)) AS flux_intra
FROM province_incidence p JOIN trips_inside_places t ON t.origin = p.province AND t.date = p.date GROUP BY ALL
