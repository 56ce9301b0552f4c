WITH answers AS (
    SELECT bucket, fetched_at::DATE AS dt, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM portfolio_pages
    WHERE http_status < 400
), records AS (
    SELECT bucket, dt, unnest(json_extract(document, '$.results[*]')) AS record
    FROM answers
    WHERE list_has_all(['OBJECT'], json_type(document, '$.results[*]'))
), fields AS (
    SELECT bucket, dt, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind FROM records
)
SELECT dt, field, count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null,
       n_records - count(*) AS n_absent, count(DISTINCT bucket) AS n_buckets,
       field IN ('cod', 'asset', 'type', 'part', 'theoricalQty') AS is_kept
FROM fields JOIN (SELECT dt, count(*) AS n_records FROM records GROUP BY dt) USING (dt)
GROUP BY dt, field, n_records
