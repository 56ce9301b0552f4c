SELECT * RENAME (codigo AS ticker, acao AS nome_empresa, tipo AS tipo_acao, participacao AS percentual_part)
FROM raw_snapshots
