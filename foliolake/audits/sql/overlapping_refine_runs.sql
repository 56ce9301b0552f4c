WITH finished AS (SELECT * FROM refine_runs WHERE ended_at > started_at)
SELECT run.run_id, run.bucket, run.job_date, count(*) AS n_overlapping,
       count(*) FILTER (other.job_date = run.job_date) AS n_same_date
FROM finished AS run
JOIN finished AS other
    ON other.bucket = run.bucket AND other.run_id <> run.run_id
    AND other.started_at < run.ended_at AND run.started_at < other.ended_at
GROUP BY ALL
