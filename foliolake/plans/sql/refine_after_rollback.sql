-- uses: refined_layer
-- The days that look back on a redelivered one, as if no redelivery had come.
SELECT * FROM refined_layer
SEMI JOIN (
    SELECT DISTINCT bucket, try_cast(dt AS DATE) AS data_pregao
    FROM snapshot_redeliveries
    WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001'
) AS changed
    ON changed.bucket = refined_layer.bucket AND refined_layer.data_pregao - changed.data_pregao BETWEEN 0 AND 6
