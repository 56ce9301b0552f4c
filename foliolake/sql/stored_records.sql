-- The records of the fetches that become snapshots.
-- uses: fetches
SELECT fetched_records.*, dt
FROM fetched_records JOIN fetches USING (bucket, fetched_at)
WHERE outcome = 'stored'
