-- uses: dated_rows
WITH inputs AS (
    SELECT DISTINCT bucket, data_pregao,
           max(landed_at) OVER (PARTITION BY bucket ORDER BY data_pregao RANGE INTERVAL 6 DAYS PRECEDING)
               AS newest_input_at
    FROM dated_rows
)
SELECT inputs.*, max(started_at) AS last_success_at,
       CASE WHEN max(started_at) IS NULL THEN 'never_refined' ELSE 'late_input' END AS reason
FROM inputs
LEFT JOIN refine_runs AS runs ON runs.bucket = inputs.bucket AND job_date = data_pregao::VARCHAR AND state = 'SUCCEEDED'
GROUP BY inputs.bucket, data_pregao, newest_input_at
HAVING max(started_at) IS NULL OR max(started_at) < newest_input_at
