-- uses: refined_layer
SELECT bucket, date_trunc('month', data_pregao)::DATE AS month_start, tipo_acao, count(*) AS n_rows,
       count(DISTINCT data_pregao) AS n_days, count(DISTINCT ticker) AS n_tickers,
       avg(media_movel_part_7d) AS mean_moving_average, max(volatilidade_part_7d) AS max_volatility
FROM refined_layer
GROUP BY ALL
