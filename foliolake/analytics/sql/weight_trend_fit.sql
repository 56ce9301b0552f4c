-- uses: daily_weights
SELECT bucket, ticker, min(data_pregao) AS first_day, count(*) AS n_days,
       regr_slope(weight, age) AS slope, regr_intercept(weight, age) AS intercept,
       CASE WHEN min(weight) < max(weight) THEN regr_r2(weight, age) END AS r_squared
FROM (SELECT *, data_pregao - min(data_pregao) OVER (PARTITION BY bucket, ticker) AS age FROM daily_weights)
GROUP BY ALL
HAVING count(*) >= 5
