-- The raw rows that later steps read, unless a query puts others in their place.
SELECT * FROM raw_snapshots
