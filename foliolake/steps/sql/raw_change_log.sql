-- uses: stored_records
-- A step that brings no validly dated row commits nothing, and so takes no number.
SELECT dense_rank() OVER (ORDER BY step) AS commit_number, bucket, dt
FROM (
    SELECT 1 AS step, bucket, dt FROM raw_snapshots
    UNION SELECT 2, bucket, dt FROM snapshot_redeliveries
    UNION SELECT 3, bucket, dt::VARCHAR FROM stored_records
)
WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001' AND try_cast(dt AS DATE) IS NOT NULL
