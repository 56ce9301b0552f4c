-- uses: requests
WITH spaced AS (
    SELECT bucket, job_date, received_at,
           received_at > lag(received_at) OVER (PARTITION BY bucket, job_date ORDER BY received_at) + INTERVAL 10 MINUTES
               AS after_pause
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bucket, job_date ORDER BY received_at) AS burst
    FROM spaced
)
SELECT bucket, job_date, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS n_requests
FROM numbered
GROUP BY bucket, job_date, burst
