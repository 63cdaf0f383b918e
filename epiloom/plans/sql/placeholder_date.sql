-- uses: placeholder_row
SELECT fecha FROM placeholder_row
