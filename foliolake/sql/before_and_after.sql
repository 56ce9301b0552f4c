-- The raw layer before and after the redeliveries, kept apart by "old" or "new" in front of the bucket.
-- uses: corrected_rows
SELECT * REPLACE ('old' || bucket AS bucket) FROM raw_snapshots
UNION ALL BY NAME
SELECT * REPLACE ('new' || bucket AS bucket) FROM corrected_rows
