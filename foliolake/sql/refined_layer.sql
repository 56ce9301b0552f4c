-- Every validly dated raw row, refined.
-- uses: dated_rows
SELECT bucket, data_pregao, codigo AS ticker, acao AS nome_empresa, tipo AS tipo_acao,
       weight AS percentual_part, quantity AS qtd_teorica, data_pregao AS dt,
       avg(weight) OVER lookback AS media_movel_part_7d,
       stddev_samp(weight) OVER lookback AS volatilidade_part_7d,
       try_cast(sum(quantity) OVER share_class AS BIGINT) AS total_qtd_por_tipo,
       count(codigo) OVER share_class AS contagem_papeis_tipo
FROM dated_rows
WINDOW lookback AS (PARTITION BY bucket, codigo ORDER BY data_pregao RANGE INTERVAL 6 DAYS PRECEDING),
       share_class AS (PARTITION BY bucket, data_pregao, tipo)
