-- uses: corrected_rows
SELECT * FROM corrected_rows
