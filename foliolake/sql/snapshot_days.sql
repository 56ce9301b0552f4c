-- Each bucket's days with any ticker, numbered, and the one before.
-- uses: holdings
SELECT bucket, data_pregao, lag(data_pregao) OVER days AS previous_day, row_number() OVER days AS day_number
FROM (SELECT DISTINCT bucket, data_pregao FROM holdings)
WINDOW days AS (PARTITION BY bucket ORDER BY data_pregao)
