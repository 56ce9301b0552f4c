-- The whole-number steps in a ticker's quantity that most of its indexes show, less those seen again late.
-- uses: holdings
WITH steps AS (
    SELECT ticker, data_pregao, lag(data_pregao) OVER days AS previous_day,
           quantity > lag(quantity) OVER days AS grew,
           greatest(quantity, lag(quantity) OVER days) / least(quantity, lag(quantity) OVER days) AS ratio
    FROM holdings
    WHERE quantity > 0
    WINDOW days AS (PARTITION BY bucket, ticker ORDER BY data_pregao)
    QUALIFY previous_day IS NOT NULL
), votes AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, data_pregao) AS n_indexes,
           CASE WHEN round(ratio) >= 2 AND abs(ratio - round(ratio)) <= least(0.001 * round(ratio), 0.01)
                THEN if(grew, round(ratio), 1 / round(ratio)) END AS factor
    FROM steps
), agreed AS (
    SELECT ticker, data_pregao, factor, count(*) AS n_agreeing, n_indexes, max(previous_day) AS since
    FROM votes
    WHERE factor IS NOT NULL
    GROUP BY ALL
    HAVING 2 * n_agreeing > n_indexes
)
SELECT * EXCLUDE (since) FROM agreed
WHERE NOT EXISTS (
    SELECT 1 FROM agreed AS earlier
    WHERE earlier.ticker = agreed.ticker AND earlier.factor = agreed.factor
      AND earlier.data_pregao > agreed.since AND earlier.data_pregao < agreed.data_pregao
)
