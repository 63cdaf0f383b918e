-- For each inhabited municipality (the centre), itself and its inhabited neighbours.
-- uses: municipal_latest, municipal_neighbours
WITH areas AS (FROM municipal_latest WHERE population > 0),
     pairs AS (SELECT code, neighbour FROM municipal_neighbours UNION SELECT codigo, codigo FROM areas)
SELECT c.codigo AS centre, c.incidence_100k AS centre_100k, m.*
FROM pairs JOIN areas c ON c.codigo = code JOIN areas m ON m.codigo = neighbour
