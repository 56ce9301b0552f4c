-- Each bucket's days with any weight, and the one before.
-- uses: daily_weights
SELECT bucket, data_pregao, lag(data_pregao) OVER (PARTITION BY bucket ORDER BY data_pregao) AS previous_day
FROM (SELECT DISTINCT bucket, data_pregao FROM daily_weights)
