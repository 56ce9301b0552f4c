-- uses: daily_weights
WITH averages AS (
    SELECT *, avg(weight) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS short_average,
           avg(weight) OVER (days RANGE INTERVAL 27 DAYS PRECEDING) AS long_average
    FROM daily_weights
    WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
)
SELECT bucket, ticker, data_pregao, CASE WHEN short_average > long_average THEN 'up' ELSE 'down' END AS direction,
       short_average, long_average
FROM averages
WHERE abs(short_average - long_average) > 1e-9
QUALIFY direction <> lag(direction) OVER (PARTITION BY bucket, ticker ORDER BY data_pregao)
