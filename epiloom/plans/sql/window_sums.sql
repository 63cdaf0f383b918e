-- uses: daily_pcr
SELECT province_id, date,
       if(row_number() OVER days >= 7, sum(cases_new) OVER (days ROWS 6 PRECEDING), NULL)::BIGINT AS cases_7,
       if(row_number() OVER days >= 14, sum(cases_new) OVER (days ROWS 13 PRECEDING), NULL)::BIGINT AS cases_14
FROM daily_pcr WINDOW days AS (PARTITION BY province_id ORDER BY date)
