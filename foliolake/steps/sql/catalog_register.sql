SELECT bucket, dt::DATE AS data_pregao, count(*) AS n_rows FROM raw_snapshots WHERE dt = '2024-06-12' GROUP BY ALL
