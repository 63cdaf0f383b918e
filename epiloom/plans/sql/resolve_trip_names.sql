WITH ends AS (
    SELECT province_origin AS raw_name, province_id_origin AS id FROM province_flux
    UNION ALL SELECT province_destination, province_id_destination FROM province_flux
), names AS (
    SELECT raw_name, count(*) AS n_ends, list(DISTINCT id) AS ids, trim(lower(strip_accents(raw_name)), ' ') AS folded
    FROM ends WHERE raw_name IS NOT NULL AND raw_name NOT IN (SELECT provincia FROM provinces) GROUP BY raw_name
), official AS (SELECT id_provincia AS id, trim(lower(strip_accents(provincia)), ' ') AS name FROM provinces),
   found AS (
    SELECT raw_name, n_ends,
           (SELECT if(count(*) = 1, min(id), NULL) FROM official WHERE list_contains(ids, id)) AS by_id,
           (SELECT if(count(*) = 1, min(id), NULL) FROM official WHERE name = folded) AS by_fold,
           (SELECT if(count(*) = 1, min(id), NULL) FROM official WHERE levenshtein(name, folded) = 1) AS by_edit
    FROM names
)
SELECT raw_name, n_ends,
       CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_fold IS NOT NULL THEN 'folded'
            WHEN by_edit IS NOT NULL THEN 'edit' ELSE 'none' END AS method,
       id_provincia AS province_id, provincia AS province
FROM found LEFT JOIN provinces ON id_provincia = coalesce(by_id, by_fold, by_edit)
