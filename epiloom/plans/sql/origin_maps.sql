-- uses: mobility_incidence
SELECT * EXCLUDE (origin, flux, origin_incidence_14, origin_incidence_7),
       map(list(origin ORDER BY origin),
           list({flux: flux, incidence_14: origin_incidence_14, incidence_7: origin_incidence_7} ORDER BY origin))
           AS origins
FROM mobility_incidence GROUP BY ALL
