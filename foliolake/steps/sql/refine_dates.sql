-- uses: refined_layer
SELECT * FROM refined_layer
SEMI JOIN refine_runs ON refine_runs.bucket = refined_layer.bucket AND job_date = data_pregao::VARCHAR
