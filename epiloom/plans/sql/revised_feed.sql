-- The case feed with every revised key replaced, added or withdrawn.
-- uses: dated_cases, winning_revisions
SELECT code, date, pcr FROM dated_cases ANTI JOIN winning_revisions USING (code, case_date)
UNION ALL SELECT code, date, pcr FROM winning_revisions WHERE NOT withdrawn
