-- uses: ring_steps
WITH borders AS (SELECT DISTINCT code, low, high FROM ring_steps)
SELECT a.code, b.code AS neighbour, count(*) AS n_segments
FROM borders a JOIN borders b USING (low, high) WHERE a.code <> b.code GROUP BY ALL
