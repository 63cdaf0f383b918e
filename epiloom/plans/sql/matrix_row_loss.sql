-- uses: province_incidence, mobility_incidence
WITH lost AS (
    SELECT province, date,
           EXISTS (FROM province_flux WHERE trip_date = p.date AND province_destination = p.province
                   AND province_origin = p.province) AS has_internal,
           EXISTS (FROM province_flux WHERE trip_date = p.date AND province_destination = p.province
                   AND province_origin <> p.province) AS has_inbound,
           EXISTS (FROM province_flux JOIN province_incidence o ON o.province = province_origin AND o.date = trip_date
                   WHERE trip_date = p.date AND province_destination = p.province
                   AND province_origin <> p.province) AS has_known_origin
    FROM province_incidence p ANTI JOIN mobility_incidence USING (province, date)
)
SELECT *, CASE WHEN NOT has_internal THEN 'no_internal_trip' WHEN NOT has_inbound THEN 'no_inbound_trip'
               ELSE 'no_origin_incidence' END AS reason
FROM lost
