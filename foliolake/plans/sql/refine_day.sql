-- uses: refined_layer
SELECT * FROM refined_layer WHERE data_pregao = DATE '2024-06-12'
