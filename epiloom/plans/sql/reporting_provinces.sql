-- uses: province_incidence
SELECT DISTINCT province_id, province, region_id, region FROM province_incidence
