-- uses: province_incidence, mobility_incidence
WITH levels(level) AS (VALUES ('region'), ('province')),
reports AS (
    SELECT level, if(level = 'region', region_id, province_id) AS area_id,
           arg_min(if(level = 'region', region, province), province_id) AS area_name, count(*) AS n_panel_rows,
           min(date) AS first_date, max(date) AS last_date, sum(cases_new)::BIGINT AS cases_total
    FROM province_incidence, levels GROUP BY 1, 2
), trips AS (
    SELECT level, if(level = 'region', region_id, province_id) AS area_id, count(*) AS n, count(DISTINCT origin) AS m
    FROM mobility_incidence, levels GROUP BY 1, 2
)
SELECT reports.*, coalesce(n, 0) AS n_matrix_rows, coalesce(m, 0) AS n_origins
FROM reports LEFT JOIN trips USING (level, area_id)
