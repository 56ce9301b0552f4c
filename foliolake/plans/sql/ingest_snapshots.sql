-- uses: stored_records
SELECT bucket, dt, fetched_at, codigo, acao, tipo, participacao, qtd_teorica FROM stored_records
