SELECT count(*) AS output_rows FROM raw_snapshots WHERE dt = '2024-06-12'
