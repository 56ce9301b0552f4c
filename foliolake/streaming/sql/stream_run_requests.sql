-- uses: requests
SELECT bucket, object_key, job_date, min(received_at) AS first_received_at, count(*) AS n_notices
FROM requests
GROUP BY ALL
