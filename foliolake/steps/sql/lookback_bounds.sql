-- uses: dated_rows
SELECT DISTINCT bucket, data_pregao, data_pregao - 6 AS lookback_start FROM dated_rows
