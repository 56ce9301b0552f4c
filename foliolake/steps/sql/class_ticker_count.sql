-- uses: refined_layer
SELECT bucket, data_pregao, tipo_acao, ticker, contagem_papeis_tipo FROM refined_layer
