-- uses: both_sides as layer, dated_rows
WITH sides AS (
    SELECT side, bucket, data_pregao, codigo AS ticker, max(weight) AS weight, max(quantity) AS quantity
    FROM dated_rows
    WHERE codigo IS NOT NULL
    GROUP BY ALL
)
SELECT bucket, data_pregao, ticker,
       CASE WHEN before.side IS NULL THEN 'added' WHEN after.side IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       before.weight AS old_weight, after.weight AS new_weight,
       before.quantity AS old_quantity, after.quantity AS new_quantity
FROM (FROM sides WHERE side = 'old') AS before
FULL JOIN (FROM sides WHERE side = 'new') AS after USING (bucket, data_pregao, ticker)
WHERE change_type <> 'changed' OR old_weight IS DISTINCT FROM new_weight OR old_quantity IS DISTINCT FROM new_quantity
