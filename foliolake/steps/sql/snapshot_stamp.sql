SELECT DISTINCT bucket, fetched_at, fetched_at::DATE AS dt,
       'raw/dt=' || dt || '/' || lower(index_code) || '_' || strftime(fetched_at, '%H%M%S') || '.parquet' AS object_key
FROM portfolio_pages LEFT JOIN index_buckets USING (bucket)
