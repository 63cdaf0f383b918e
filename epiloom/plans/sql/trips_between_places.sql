-- uses: trips_by_name
SELECT * FROM trips_by_name WHERE (origin = destination) IS NOT TRUE
