SELECT trip_date AS date, province_origin AS origin, province_destination AS destination, flux FROM province_flux
