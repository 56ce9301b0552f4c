-- uses: fetches
SELECT fetches.*,
       CASE WHEN outcome = 'stored'
            THEN 'raw/dt=' || dt || '/' || lower(index_code) || '_' || strftime(fetched_at, '%H%M%S') || '.parquet'
       END AS object_key
FROM fetches LEFT JOIN index_buckets USING (bucket)
