-- uses: daily_weights
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY bucket, ticker ORDER BY data_pregao) AS place FROM daily_weights
), smoothed AS (
    SELECT *, weight AS ewma, 0::DOUBLE AS variance FROM numbered WHERE place = 1
    UNION ALL
    SELECT next.*, ewma + 0.25 * (next.weight - ewma), 0.75 * (variance + 0.25 * (next.weight - ewma) ** 2)
    FROM smoothed
    JOIN numbered AS next ON next.bucket = smoothed.bucket AND next.ticker = smoothed.ticker
        AND next.place = smoothed.place + 1
)
SELECT bucket, ticker, data_pregao, weight, ewma, sqrt(variance) AS ew_volatility FROM smoothed
