-- uses: daily_weights
WITH changes AS (
    SELECT *, lag(weight) OVER days AS previous_weight, round(weight - previous_weight, 6) AS weight_change,
           data_pregao - lag(data_pregao) OVER days AS age
    FROM daily_weights
    WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
)
SELECT data_pregao, CASE WHEN weight_change > 0 THEN 'gain' ELSE 'loss' END AS direction,
       row_number() OVER (PARTITION BY data_pregao, direction ORDER BY abs(weight_change) DESC, bucket, ticker)::INTEGER
           AS mover_rank,
       bucket, ticker, previous_weight, weight, weight_change
FROM changes
WHERE age <= 6 AND weight_change <> 0
QUALIFY mover_rank <= 20
