-- uses: first_reports, dated_revisions
WITH releases AS (SELECT DISTINCT published_at::DATE AS release_date FROM dated_revisions),
     days AS (SELECT code, date FROM first_reports UNION SELECT code, date FROM dated_revisions),
     versions AS (SELECT *, if(withdrawn, 0, coalesce(pcr, 0)) AS n FROM dated_revisions),
     known AS (
    SELECT release_date, code,
           coalesce(last(n ORDER BY published_at, revision_id) FILTER (published_at::DATE <= release_date),
                    first_pcr, 0) AS n_then,
           coalesce(last(n ORDER BY published_at, revision_id), first_pcr, 0) AS n_final
    FROM days LEFT JOIN first_reports USING (code, date) LEFT JOIN versions USING (code, date)
    JOIN releases ON date BETWEEN release_date - 14 AND release_date - 1
    GROUP BY release_date, code, date, first_pcr
)
SELECT release_date, code, sum(n_then)::BIGINT AS pcr_then, sum(n_final)::BIGINT AS pcr_final FROM known GROUP BY 1, 2
