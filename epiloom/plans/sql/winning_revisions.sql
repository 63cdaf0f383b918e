-- uses: dated_revisions
SELECT * FROM dated_revisions
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY published_at DESC, revision_id DESC) = 1
