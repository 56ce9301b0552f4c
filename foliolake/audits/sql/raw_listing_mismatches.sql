WITH files AS (
    SELECT bucket, 'raw/dt=' || dt || '/' || file_name AS object_key, count(*) AS n_rows FROM raw_snapshots GROUP BY ALL
)
SELECT bucket, object_key, 'not_listed' AS problem, n_rows, NULL::BIGINT AS size_bytes
FROM files ANTI JOIN lake_objects USING (bucket, object_key)
UNION ALL
SELECT bucket, object_key, 'no_rows', NULL, size_bytes
FROM lake_objects ANTI JOIN files USING (bucket, object_key)
WHERE object_key LIKE 'raw/dt=%.parquet'
