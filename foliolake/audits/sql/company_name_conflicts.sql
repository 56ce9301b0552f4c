-- uses: dated_rows
WITH names AS (
    SELECT bucket, data_pregao, codigo AS ticker, max(acao) AS nome_empresa
    FROM dated_rows
    WHERE codigo IS NOT NULL AND acao IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT data_pregao, ticker, nome_empresa AS usual_name, count(*) AS n_agreeing,
           (sum(count(*)) OVER (PARTITION BY data_pregao, ticker))::BIGINT AS n_indexes
    FROM names
    GROUP BY data_pregao, ticker, nome_empresa
    QUALIFY 2 * n_agreeing > n_indexes
)
SELECT * FROM names JOIN usual USING (data_pregao, ticker) WHERE nome_empresa <> usual_name
