-- The newest redelivered rows, and the raw rows of the days that they would replace.
-- uses: newest_redeliveries
SELECT *, 'new' AS side FROM newest_redeliveries
UNION ALL BY NAME
SELECT *, 'old' AS side FROM raw_snapshots SEMI JOIN newest_redeliveries USING (bucket, dt)
