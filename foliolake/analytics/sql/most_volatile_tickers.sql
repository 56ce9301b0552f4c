-- uses: holdings
WITH frames AS (
    SELECT holdings.bucket, holdings.data_pregao, ticker, stddev_samp(past.weight) AS volatility,
           avg(past.weight) AS moving_average, count(past.weight) AS n_values
    FROM holdings
    JOIN dated_rows AS past
        ON past.bucket = holdings.bucket AND codigo = ticker AND holdings.data_pregao - past.data_pregao BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT bucket, data_pregao,
       row_number() OVER (PARTITION BY bucket, data_pregao ORDER BY round(volatility, 6) DESC, ticker)::INTEGER
           AS volatility_rank,
       ticker, volatility, moving_average, n_values
FROM frames
WHERE n_values >= 2
QUALIFY volatility_rank <= 5
