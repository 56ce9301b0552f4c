-- uses: daily_weights
SELECT bucket, data_pregao, count(*) AS n_tickers, sum(share * share) AS hhi, 1 / hhi AS effective_tickers,
       max(share) AS top_share, sum(share) FILTER (place <= 10) AS top10_share
FROM (
    SELECT *, weight / sum(weight) OVER (PARTITION BY bucket, data_pregao) AS share,
           row_number() OVER (PARTITION BY bucket, data_pregao ORDER BY weight DESC) AS place
    FROM daily_weights
    WHERE weight > 0
)
GROUP BY bucket, data_pregao
