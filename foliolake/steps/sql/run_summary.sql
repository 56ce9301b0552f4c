-- uses: dated_rows
SELECT 'run_summary' AS job_name, 'SUCCEEDED' AS status, DATE '2024-06-12' AS process_date,
       count(*) FILTER (dt = '2024-06-12') AS output_rows, count(*) AS lookback_rows
FROM dated_rows
WHERE data_pregao BETWEEN DATE '2024-06-06' AND DATE '2024-06-12'
