-- uses: daily_pcr
SELECT *, (sum(cases_new) OVER (PARTITION BY province_id ORDER BY date))::BIGINT AS cases_acc FROM daily_pcr
