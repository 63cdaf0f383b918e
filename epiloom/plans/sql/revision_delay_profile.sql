-- uses: case_version_history, first_reports
WITH steps AS (
    SELECT floor((valid_from::DATE - date) / 7)::BIGINT AS delay_weeks,
           coalesce(pcr, 0) - coalesce(lag(coalesce(pcr, 0)) OVER (PARTITION BY code, date ORDER BY version_no),
                                       first_pcr, 0) AS step
    FROM case_version_history LEFT JOIN first_reports USING (code, date)
), profile AS (
    SELECT delay_weeks, count(*) AS n_versions, count(*) FILTER (step > 0) AS n_raised,
           count(*) FILTER (step < 0) AS n_lowered, sum(step)::BIGINT AS net_change,
           sum(abs(step))::BIGINT AS abs_change
    FROM steps GROUP BY delay_weeks
)
SELECT *, sum(abs_change) OVER (ORDER BY delay_weeks) / nullif(sum(abs_change) OVER (), 0) AS settled_share
FROM profile
