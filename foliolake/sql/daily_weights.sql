-- The holdings that have a weight.
-- uses: holdings
SELECT bucket, data_pregao, ticker, weight FROM holdings WHERE weight IS NOT NULL
