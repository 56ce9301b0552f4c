-- uses: dated_rows
WITH states AS (
    SELECT bucket, codigo AS ticker, data_pregao, max(acao) AS nome_empresa, max(tipo) AS tipo_acao
    FROM dated_rows
    WHERE codigo IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT *, row_number() OVER days AS place, count(*) OVER (PARTITION BY bucket, ticker) AS all_days
    FROM states
    WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
    QUALIFY place = 1 OR nome_empresa IS DISTINCT FROM lag(nome_empresa) OVER days
        OR tipo_acao IS DISTINCT FROM lag(tipo_acao) OVER days
)
SELECT bucket, ticker, row_number() OVER days::INTEGER AS version, nome_empresa, tipo_acao, data_pregao AS valid_from,
       lead(data_pregao) OVER days AS valid_to, coalesce(lead(place) OVER days, all_days + 1) - place AS n_days
FROM starts
WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
