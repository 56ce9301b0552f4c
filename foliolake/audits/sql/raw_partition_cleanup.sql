-- uses: newest_redeliveries as layer, dated_rows
SELECT objects.bucket, object_key, data_pregao AS dt, size_bytes,
       count(*) OVER folder AS folder_objects, sum(size_bytes) OVER folder::BIGINT AS folder_bytes
FROM lake_objects AS objects
JOIN (SELECT DISTINCT bucket, data_pregao FROM dated_rows) AS days
    ON days.bucket = objects.bucket AND starts_with(object_key, 'raw/dt=' || data_pregao || '/')
WINDOW folder AS (PARTITION BY objects.bucket, data_pregao)
