-- uses: dated_rows
WITH latencies AS (
    SELECT days.bucket, dt, (epoch_us(min(ended_at)) - epoch_us(landed_at)) / 1e6 AS latency
    FROM (SELECT bucket, dt, min(landed_at) AS landed_at FROM dated_rows GROUP BY ALL) AS days
    LEFT JOIN refine_runs AS runs
        ON runs.bucket = days.bucket AND job_date = dt AND state = 'SUCCEEDED' AND started_at >= landed_at
    GROUP BY days.bucket, dt, landed_at
)
SELECT bucket, count(*) AS n_days, count(latency) AS n_served, quantile_cont(latency, 0.5) AS median_seconds,
       quantile_cont(latency, 0.95) AS p95_seconds, max(latency) AS max_seconds
FROM latencies
GROUP BY bucket
