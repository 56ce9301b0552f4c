-- uses: holdings
WITH portfolios AS (
    SELECT bucket, ticker, count(*) OVER (PARTITION BY bucket, data_pregao) AS size
    FROM holdings
    QUALIFY data_pregao = max(data_pregao) OVER (PARTITION BY bucket)
)
SELECT a.bucket AS bucket_a, b.bucket AS bucket_b, a.size AS n_a, b.size AS n_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM portfolios AS a JOIN portfolios AS b ON a.ticker = b.ticker AND a.bucket < b.bucket
GROUP BY a.bucket, b.bucket, a.size, b.size
HAVING jaccard >= 0.5
