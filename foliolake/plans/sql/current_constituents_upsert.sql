-- uses: dated_rows
SELECT bucket, codigo AS ticker, min(data_pregao) OVER holding AS first_seen, data_pregao AS last_seen,
       acao AS nome_empresa, tipo AS tipo_acao, weight AS percentual_part, quantity AS qtd_teorica,
       data_pregao = max(data_pregao) OVER (PARTITION BY bucket) AS is_member
FROM dated_rows
WHERE codigo IS NOT NULL
WINDOW holding AS (PARTITION BY bucket, codigo)
QUALIFY row_number() OVER (
    holding ORDER BY data_pregao DESC, landed_at DESC, weight DESC NULLS LAST, quantity DESC NULLS LAST,
                     acao DESC NULLS LAST, tipo DESC NULLS LAST
) = 1
