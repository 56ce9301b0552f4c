-- uses: holdings
WITH steps AS (
    SELECT bucket, ticker, data_pregao, lag(data_pregao) OVER days AS previous_day,
           lag(quantity) OVER days AS old_quantity, quantity AS new_quantity
    FROM holdings
    WHERE quantity IS NOT NULL
    WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
)
SELECT *, new_quantity / nullif(old_quantity, 0) AS ratio,
       count(*) OVER (PARTITION BY bucket, data_pregao) AS n_revised_in_index
FROM steps
WHERE old_quantity <> new_quantity
