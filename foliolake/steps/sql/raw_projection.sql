-- uses: fetched_records
SELECT bucket, fetched_at::DATE::VARCHAR AS dt, codigo, acao, tipo, participacao, qtd_teorica FROM fetched_records
