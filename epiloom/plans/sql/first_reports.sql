-- Each code's unrevised PCR count by day.
-- uses: dated_cases
SELECT code, date, coalesce(sum(pcr), 0)::BIGINT AS first_pcr
FROM dated_cases WHERE code IS NOT NULL AND date IS NOT NULL GROUP BY code, date
