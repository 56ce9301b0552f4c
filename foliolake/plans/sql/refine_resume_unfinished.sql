-- uses: refined_layer
WITH unfinished AS (
    SELECT bucket, job_date FROM refine_runs GROUP BY ALL HAVING NOT bool_or(state = 'SUCCEEDED')
)
SELECT * FROM refined_layer
SEMI JOIN unfinished ON unfinished.bucket = refined_layer.bucket AND job_date = data_pregao::VARCHAR
