-- uses: dated_rows
SELECT count(*) AS lookback_rows FROM dated_rows WHERE data_pregao BETWEEN DATE '2024-06-06' AND DATE '2024-06-12'
