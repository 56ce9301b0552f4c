-- uses: daily_weights
SELECT bucket, ticker, data_pregao, weight, count(*) OVER sessions::INTEGER AS n_values,
       min(data_pregao) OVER sessions AS first_day, avg(weight) OVER sessions AS moving_average,
       stddev_samp(weight) OVER sessions AS volatility
FROM daily_weights JOIN market_calendar ON cal_date = data_pregao AND is_session
WINDOW sessions AS (PARTITION BY bucket, ticker ORDER BY data_pregao ROWS 6 PRECEDING)
