SELECT bucket, layer, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes = 0) AS n_empty,
       count(*) FILTER (ends_with(object_key, '.parquet') AND size_bytes < 1048576) AS n_small_parquet,
       max(last_modified) AS last_modified
FROM (SELECT *, regexp_extract(object_key, '^([^/]*)/', 1) AS layer FROM lake_objects)
GROUP BY CUBE (bucket, layer)
