-- uses: typed_layer
SELECT bucket, dt, data_pregao, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       max(file_rows) AS largest_file_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (SELECT *, count(*) OVER (PARTITION BY bucket, dt, file_name) AS file_rows FROM typed_layer)
GROUP BY ALL
