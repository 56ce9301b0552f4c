-- The raw rows of valid days.
-- uses: typed_layer
SELECT * FROM typed_layer WHERE data_pregao IS NOT NULL
