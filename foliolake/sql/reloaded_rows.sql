-- The raw layer once the stored fetches have replaced their days.
-- uses: stored_records
WITH fetched AS (
    SELECT bucket, dt::VARCHAR AS dt, codigo, acao, tipo, participacao, qtd_teorica FROM stored_records
)
SELECT * FROM raw_snapshots ANTI JOIN fetched USING (bucket, dt)
UNION ALL BY NAME
SELECT * FROM fetched
