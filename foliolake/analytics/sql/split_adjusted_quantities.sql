-- uses: splits
SELECT bucket, holdings.ticker, holdings.data_pregao, quantity, coalesce(product(factor), 1) AS adjustment,
       quantity * adjustment AS adjusted_quantity
FROM holdings
LEFT JOIN splits ON splits.ticker = holdings.ticker AND splits.data_pregao > holdings.data_pregao
WHERE quantity IS NOT NULL
GROUP BY bucket, holdings.ticker, holdings.data_pregao, quantity
