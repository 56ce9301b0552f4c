-- uses: daily_weights
WITH troughs AS (
    SELECT bucket, ticker, round(peak - weight, 6) AS max_drawdown,
           CASE WHEN max_drawdown > 0 THEN peak END AS peak_weight,
           CASE WHEN max_drawdown > 0 THEN data_pregao END AS trough_day
    FROM (SELECT *, max(weight) OVER (PARTITION BY bucket, ticker ORDER BY data_pregao) AS peak FROM daily_weights)
    QUALIFY row_number() OVER (PARTITION BY bucket, ticker ORDER BY max_drawdown DESC, data_pregao) = 1
)
SELECT bucket, ticker, max_drawdown, min(data_pregao) FILTER (weight = peak_weight) AS peak_day, peak_weight,
       trough_day, min(data_pregao) FILTER (data_pregao > trough_day AND weight >= peak_weight) AS recovery_day
FROM troughs JOIN daily_weights USING (bucket, ticker)
GROUP BY ALL
