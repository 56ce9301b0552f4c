-- uses: weighted_days
WITH leaders AS (
    SELECT bucket, ticker
    FROM (FROM daily_weights QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY bucket))
    QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY weight DESC, ticker) <= 10
), changes AS (
    SELECT today.bucket, today.ticker, today.data_pregao, round(today.weight - before.weight, 6) AS change
    FROM (FROM daily_weights JOIN leaders USING (bucket, ticker) JOIN weighted_days USING (bucket, data_pregao)) AS today
    JOIN daily_weights AS before
        ON before.bucket = today.bucket AND before.ticker = today.ticker AND before.data_pregao = today.previous_day
)
SELECT a.bucket, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_days,
       CASE WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1 THEN corr(a.change, b.change) END
           AS correlation
FROM changes AS a JOIN changes AS b ON a.bucket = b.bucket AND a.data_pregao = b.data_pregao AND a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 20
