-- uses: typed_layer
SELECT bucket, dt, file_name, codigo, participacao, qtd_teorica,
       CASE WHEN data_pregao IS NULL THEN 'bad_date'
            WHEN coalesce(trim(codigo, ' '), '') = '' THEN 'no_ticker'
            WHEN weight IS NULL THEN 'bad_weight'
            WHEN weight < 0 OR weight > 100 THEN 'weight_out_of_range'
            WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN quantity < 0 THEN 'negative_quantity' END AS reason
FROM typed_layer
WHERE reason IS NOT NULL
