-- uses: daily_weights
WITH companies AS (
    SELECT bucket, data_pregao, codigo AS ticker, max(upper(trim(acao, ' '))) AS company
    FROM dated_rows
    WHERE trim(acao, ' ') <> ''
    GROUP BY ALL
)
SELECT bucket, data_pregao, company, count(*) AS n_tickers, sum(weight) AS total_weight,
       first(ticker ORDER BY weight DESC, ticker) AS main_ticker, max(weight) AS main_weight
FROM daily_weights JOIN companies USING (bucket, data_pregao, ticker)
GROUP BY ALL
HAVING count(*) >= 2
