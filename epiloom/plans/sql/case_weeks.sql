-- uses: pcr_rows
SELECT code, date, date + (7 - isodow(date))::INT AS week_end FROM pcr_rows
