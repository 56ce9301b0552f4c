-- uses: refined_layer
SELECT bucket, data_pregao, tipo_acao, ticker, total_qtd_por_tipo FROM refined_layer
