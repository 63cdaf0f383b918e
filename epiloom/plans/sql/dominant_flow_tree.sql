-- uses: travel_links
WITH RECURSIVE pulls AS (
    SELECT provincia AS province,
           (SELECT coalesce(sum(weight), 0) FROM travel_links WHERE destination = provincia) AS pull,
           (SELECT first(destination ORDER BY weight DESC, destination) FROM travel_links WHERE origin = provincia)
               AS main
    FROM provinces
), parents AS (
    SELECT p.province, if(m.pull > p.pull, p.main, NULL) AS parent FROM pulls p LEFT JOIN pulls m ON m.province = p.main
), chain (province, ancestor, steps) AS (
    SELECT province, province, 0::BIGINT FROM parents
    UNION ALL SELECT c.province, p.parent, steps + 1
    FROM chain c JOIN parents p ON p.province = c.ancestor WHERE p.parent IS NOT NULL
)
SELECT province, parent, arg_max(ancestor, steps) AS centre, max(steps) AS depth,
       (SELECT count(*) FROM chain below WHERE below.ancestor = p.province) AS catchment_size
FROM parents p JOIN chain USING (province) GROUP BY p.province, parent
