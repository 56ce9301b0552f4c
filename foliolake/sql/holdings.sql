-- One row per bucket, day and ticker, with its greatest weight and quantity.
-- uses: dated_rows
SELECT bucket, data_pregao, codigo AS ticker, max(weight) AS weight, max(quantity) AS quantity
FROM dated_rows
WHERE codigo IS NOT NULL
GROUP BY ALL
