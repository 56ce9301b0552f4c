-- uses: corrected_rows as layer, refined_layer
SELECT * FROM refined_layer
SEMI JOIN (SELECT DISTINCT bucket, data_pregao FROM dated_rows SEMI JOIN newest_redeliveries USING (bucket, dt)) AS changed
    ON changed.bucket = refined_layer.bucket AND refined_layer.data_pregao - changed.data_pregao BETWEEN 0 AND 6
