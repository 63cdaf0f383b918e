-- uses: municipal_latest, municipal_neighbours
WITH RECURSIVE areas AS (FROM municipal_latest WHERE population > 0),
high AS (FROM areas WHERE incidence_100k > 1.2 * (SELECT sum(casos) * 100000 / sum(population) FROM areas)),
reach (codigo, other) AS (
    SELECT codigo, codigo FROM high
    UNION SELECT r.codigo, neighbour
    FROM reach r JOIN municipal_neighbours ON code = other JOIN high h ON h.codigo = neighbour
), labelled AS (SELECT codigo, min(other) AS cluster_code FROM reach GROUP BY codigo)
SELECT codigo, cluster_code, count(*) OVER w AS n_areas, (sum(casos) OVER w)::BIGINT AS cluster_cases,
       (sum(population) OVER w)::BIGINT AS cluster_population
FROM labelled JOIN high USING (codigo) WINDOW w AS (PARTITION BY cluster_code)
