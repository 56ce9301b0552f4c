SELECT * FROM raw_snapshots
