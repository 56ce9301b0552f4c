WITH failures AS (
    SELECT *, EXISTS (
               SELECT 1 FROM refine_runs AS later
               WHERE later.bucket = run.bucket AND later.job_date = run.job_date
                 AND later.state = 'SUCCEEDED' AND later.started_at > run.started_at
           ) AS made_good
    FROM refine_runs AS run
    WHERE state NOT IN ('SUCCEEDED', 'RUNNING')
)
SELECT date_trunc('week', started_at)::DATE AS week_start, state, string_split(error_text, chr(10))[1] AS cause,
       count(*) AS n_runs, count(DISTINCT bucket) AS n_indexes,
       sum(greatest(epoch_us(ended_at) - epoch_us(started_at), 0)) / 1e6 AS lost_seconds,
       count(*) FILTER (made_good) AS n_made_good
FROM failures
GROUP BY ALL
