-- uses: refined_layer
SELECT * FROM refined_layer QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY bucket)
