-- Every notified record with the verdict on it and the date text of its key.
-- uses: notified_records
SELECT *,
       split_part(list_filter(string_split(object_key, '/'), lambda part: starts_with(part, 'dt='))[1], '=', 2)
           AS job_date,
       CASE WHEN bool_or(bucket IS NULL OR object_key IS NULL) OVER earlier THEN 'abandoned'
            WHEN bucket IS NULL OR object_key IS NULL THEN 'broken'
            WHEN NOT coalesce(starts_with(event_name, 'ObjectCreated:'), false) THEN 'other_event'
            WHEN NOT (starts_with(object_key, 'raw/') AND ends_with(object_key, '.parquet')) THEN 'other_object'
            WHEN NOT contains(object_key, 'raw/dt=') THEN 'no_partition'
            ELSE 'accepted' END AS verdict
FROM notified_records
WINDOW earlier AS (PARTITION BY delivery_id ORDER BY record_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
