-- uses: notified_records
WITH timed AS (
    SELECT *, try_cast(event_time AS TIMESTAMP) AS happened_at, starts_with(event_name, 'ObjectCreated:') AS created,
           unnest([0, 15, 30, 45]) AS minutes_back
    FROM notified_records
    WHERE regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}') AND happened_at IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTES, happened_at) - to_minutes(minutes_back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_records, count(*) FILTER (created) AS n_created,
       coalesce(sum(size_bytes) FILTER (created), 0)::BIGINT AS created_bytes,
       count(*) FILTER (received_at > happened_at + INTERVAL 5 MINUTES) AS n_delayed
FROM timed
GROUP BY window_start
