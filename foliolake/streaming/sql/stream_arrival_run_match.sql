WITH files AS (
    SELECT *, regexp_extract(object_key, '^raw/dt=([^/=]*)', 1) AS job_date
    FROM lake_objects
    WHERE starts_with(object_key, 'raw/dt=') AND ends_with(object_key, '.parquet')
)
SELECT files.bucket, object_key, files.job_date, count(run_id) AS n_runs,
       first(run_id ORDER BY started_at, run_id) AS first_run_id, min(started_at) AS first_started_at
FROM files
LEFT JOIN refine_runs AS runs
    ON runs.bucket = files.bucket AND runs.job_date = files.job_date
    AND started_at BETWEEN last_modified AND last_modified + INTERVAL 10 MINUTES
GROUP BY ALL
