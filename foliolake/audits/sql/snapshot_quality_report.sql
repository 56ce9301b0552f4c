-- uses: dated_rows
SELECT bucket, data_pregao, count(*) AS n_rows, count(DISTINCT codigo) AS n_tickers,
       count(*) - count(codigo) AS n_null_tickers,
       count(DISTINCT codigo) FILTER (ticker_rows > 1) AS n_repeated_tickers,
       count(DISTINCT codigo) FILTER (ticker_weights > 1) AS n_conflicting_tickers,
       count(*) - count(weight) AS n_bad_weights, count(*) - count(quantity) AS n_bad_quantities,
       sum(weight) AS weight_sum, coalesce(round(sum(weight), 6) BETWEEN 99.5 AND 100.5, false) AS sums_to_100
FROM (
    SELECT *, count(*) OVER ticker AS ticker_rows, count(DISTINCT weight) OVER ticker AS ticker_weights
    FROM dated_rows
    WINDOW ticker AS (PARTITION BY bucket, dt, codigo)
)
GROUP BY ALL
