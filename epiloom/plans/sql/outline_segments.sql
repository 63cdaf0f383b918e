-- The segments that occur an odd number of times in a province's rings.
-- uses: ring_steps
SELECT code[:-4]::BIGINT AS province_id, low, high
FROM ring_steps WHERE regexp_full_match(code, '\d{4,18}') GROUP BY ALL HAVING count(*) % 2 = 1
