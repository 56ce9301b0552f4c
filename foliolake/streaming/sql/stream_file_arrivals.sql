-- uses: typed_layer
SELECT bucket, dt, file_name, count(*) AS n_rows, min(landed_at) AS landed_at, data_pregao,
       (min(landed_at)::DATE - data_pregao)::INTEGER AS days_late
FROM typed_layer
WHERE ends_with(file_name, '.parquet')
GROUP BY bucket, dt, file_name, data_pregao
