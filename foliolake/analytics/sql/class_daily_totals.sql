-- uses: dated_rows
SELECT bucket, data_pregao, grouping(tipo) = 1 AS is_total, tipo AS tipo_acao,
       try_cast(sum(quantity) AS BIGINT) AS total_qtd_por_tipo, sum(weight) AS total_weight,
       count(codigo) AS contagem_papeis_tipo
FROM dated_rows
GROUP BY bucket, data_pregao, ROLLUP (tipo)
