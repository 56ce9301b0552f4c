-- uses: refined_layer
SELECT bucket, ticker, count(DISTINCT data_pregao) AS n_days, min(data_pregao) AS first_day,
       max(data_pregao) AS last_day, max(media_movel_part_7d) AS max_moving_average,
       avg(volatilidade_part_7d) AS mean_volatility
FROM refined_layer
WHERE ticker IS NOT NULL AND percentual_part >= 5
GROUP BY ALL
