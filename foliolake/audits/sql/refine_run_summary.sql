-- uses: dated_rows
SELECT days.bucket, process_date, count(*) FILTER (data_pregao = process_date) AS output_rows,
       count(*) AS lookback_rows, count(DISTINCT data_pregao)::INTEGER AS lookback_days
FROM (SELECT DISTINCT bucket, data_pregao AS process_date FROM dated_rows) AS days
JOIN dated_rows ON dated_rows.bucket = days.bucket AND process_date - data_pregao BETWEEN 0 AND 6
GROUP BY ALL
