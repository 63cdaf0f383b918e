-- uses: neighbourhood_members
SELECT centre AS codigo, count(*) - 1 AS n_neighbours, centre_100k AS raw_100k, sum(casos)::BIGINT AS pooled_cases,
       sum(population)::BIGINT AS pooled_population, pooled_cases * 100000 / pooled_population AS smoothed_100k
FROM neighbourhood_members GROUP BY centre, centre_100k
