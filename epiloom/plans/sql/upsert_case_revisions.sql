-- uses: dated_cases, winning_revisions
WITH standing AS (
    SELECT code, date, total, pcr, ac, ag, elisa, unk, NULL::BIGINT AS revision_id
    FROM dated_cases ANTI JOIN winning_revisions USING (code, date) WHERE code IS NOT NULL AND date IS NOT NULL
    UNION ALL SELECT code, date, total, pcr, ac, ag, elisa, unk, revision_id FROM winning_revisions WHERE NOT withdrawn
)
SELECT code, date, coalesce(sum(COLUMNS('^(total|pcr|ac|ag|elisa|unk)$')), 0)::BIGINT AS "\1", revision_id
FROM standing GROUP BY code, date, revision_id
