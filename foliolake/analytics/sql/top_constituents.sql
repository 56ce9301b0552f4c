-- uses: weighted_days
WITH ranked AS (
    SELECT *, row_number() OVER snapshot::INTEGER AS weight_rank, sum(weight) OVER snapshot AS cumulative_weight
    FROM daily_weights JOIN weighted_days USING (bucket, data_pregao)
    WINDOW snapshot AS (PARTITION BY bucket, data_pregao ORDER BY weight DESC, ticker)
)
SELECT today.bucket, today.data_pregao, today.weight_rank, today.ticker, today.weight, today.cumulative_weight,
       before.weight_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS before
    ON before.bucket = today.bucket AND before.ticker = today.ticker AND before.data_pregao = today.previous_day
WHERE today.weight_rank <= 10
