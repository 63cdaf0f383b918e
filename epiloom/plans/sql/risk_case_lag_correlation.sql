-- uses: import_risk, province_incidence
SELECT province_id, lag_days, count(*) AS n_pairs,
       if(count(*) >= 3 AND count(DISTINCT imported_cases) > 1 AND count(DISTINCT cases_new) > 1,
          corr(imported_cases, cases_new), NULL) AS correlation
FROM (SELECT *, unnest([0, 7, 14, 21]) AS lag_days FROM import_risk) r
JOIN province_incidence p ON p.province = r.destination AND p.date = r.date + lag_days
GROUP BY province_id, lag_days
