-- uses: mobility_incidence
SELECT province, date, incidence_14, incidence_7, flux_intra, count(*) AS n_origins,
       list({origin: origin, flux: flux, incidence_14: origin_incidence_14, incidence_7: origin_incidence_7}
            ORDER BY origin) AS origins
FROM mobility_incidence GROUP BY ALL
