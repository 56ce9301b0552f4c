WITH runs AS (
    SELECT started_at,
           coalesce(ended_at, max(greatest(started_at, ended_at)) OVER () + INTERVAL 1 MICROSECOND) AS ended_at
    FROM refine_runs
), pieces AS (
    SELECT cal_day::DATE AS run_day, greatest(started_at, cal_day) AS started_at, ended_at
    FROM runs, unnest(generate_series(date_trunc('day', started_at), ended_at, INTERVAL 1 DAY)) AS days (cal_day)
    WHERE ended_at > started_at AND ended_at > cal_day
), levels AS (
    SELECT run_day, instant, count(*) FILTER (started_at <= instant AND instant < ended_at) AS in_progress, count(*) AS n_runs
    FROM (SELECT DISTINCT run_day, started_at AS instant FROM pieces) JOIN pieces USING (run_day)
    GROUP BY ALL
)
SELECT run_day, n_runs, in_progress AS peak_runs, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY in_progress DESC, instant) = 1
