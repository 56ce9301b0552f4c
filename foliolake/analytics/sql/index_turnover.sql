-- uses: weighted_days
WITH after AS (
    SELECT bucket, data_pregao, previous_day, ticker, weight AS new_weight
    FROM daily_weights JOIN weighted_days USING (bucket, data_pregao)
    WHERE previous_day IS NOT NULL
), before AS (
    SELECT days.bucket, days.data_pregao, previous_day, ticker, weight AS old_weight
    FROM daily_weights AS weights
    JOIN weighted_days AS days ON days.bucket = weights.bucket AND previous_day = weights.data_pregao
)
SELECT bucket, data_pregao, previous_day,
       sum(abs(coalesce(new_weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover,
       coalesce(sum(new_weight) FILTER (old_weight IS NULL), 0) AS entered_weight,
       coalesce(sum(old_weight) FILTER (new_weight IS NULL), 0) AS exited_weight
FROM after FULL JOIN before USING (bucket, data_pregao, previous_day, ticker)
GROUP BY ALL
