WITH sessions AS (
    SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS session_number FROM market_calendar WHERE is_session
), missing AS (
    SELECT bucket, index_code, cal_date,
           session_number - row_number() OVER (PARTITION BY bucket ORDER BY cal_date) AS gap
    FROM index_buckets JOIN sessions ON cal_date BETWEEN enrolled_on AND least(retired_on, DATE '2024-06-28')
    WHERE NOT EXISTS (FROM raw_snapshots AS raw WHERE raw.bucket = index_buckets.bucket AND dt = cal_date::VARCHAR)
)
SELECT bucket, min(cal_date) AS gap_start, index_code, max(cal_date) AS gap_end, count(*) AS n_sessions
FROM missing
GROUP BY bucket, index_code, gap
