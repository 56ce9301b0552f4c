-- The raw layer once the redeliveries have replaced their days.
-- uses: newest_redeliveries
SELECT * FROM raw_snapshots ANTI JOIN newest_redeliveries USING (bucket, dt)
UNION ALL BY NAME
SELECT * FROM newest_redeliveries
