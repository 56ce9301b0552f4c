-- The rows of each redelivered day's newest delivery.
SELECT * FROM snapshot_redeliveries
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY bucket, dt)
