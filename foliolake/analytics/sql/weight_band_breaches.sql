-- uses: daily_weights
SELECT bucket, ticker, data_pregao, weight, count(*) OVER baseline AS n_baseline,
       avg(weight) OVER baseline AS baseline_mean, stddev_samp(weight) OVER baseline AS baseline_stddev,
       (weight - baseline_mean) / baseline_stddev AS z_score
FROM daily_weights
WINDOW baseline AS (
    PARTITION BY bucket, ticker ORDER BY data_pregao RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n_baseline >= 10 AND min(weight) OVER baseline < max(weight) OVER baseline AND round(abs(z_score), 6) > 3
