-- uses: dated_revisions
WITH published AS (
    SELECT *, if(withdrawn, 'withdrawn', [total, pcr, ac, ag, elisa, unk]::VARCHAR) AS state FROM dated_revisions
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY code, date, published_at)
), opening AS (
    FROM published QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code, date ORDER BY published_at)
)
SELECT code, date, row_number() OVER w AS version_no, revision_id, withdrawn, if(withdrawn, NULL, pcr) AS pcr,
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM opening WINDOW w AS (PARTITION BY code, date ORDER BY published_at)
