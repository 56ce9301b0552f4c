-- uses: daily_weights
WITH bars AS (
    SELECT bucket, ticker, date_trunc('month', data_pregao)::DATE AS month_start,
           first(weight ORDER BY data_pregao) AS open_weight, max(weight) AS high_weight, min(weight) AS low_weight,
           last(weight ORDER BY data_pregao) AS close_weight, avg(weight) AS mean_weight, count(*) AS n_days
    FROM daily_weights
    GROUP BY ALL
)
SELECT bars.*, before.close_weight AS previous_close
FROM bars
LEFT JOIN bars AS before
    ON before.bucket = bars.bucket AND before.ticker = bars.ticker
    AND before.month_start + INTERVAL 1 MONTH = bars.month_start
