-- uses: typed_layer
SELECT DISTINCT bucket, dt, data_pregao FROM typed_layer
