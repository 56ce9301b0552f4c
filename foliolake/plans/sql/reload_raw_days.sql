-- uses: reloaded_rows as layer, dated_rows
WITH after AS (
    SELECT bucket, dt, count(*) AS rows_after, count(DISTINCT codigo) AS tickers_after,
           bool_and(file_name IS NULL) AS fetched
    FROM dated_rows
    GROUP BY ALL
), before AS (
    SELECT bucket, dt, count(*) AS rows_before FROM raw_snapshots GROUP BY ALL
)
SELECT bucket, dt::DATE AS dt,
       CASE WHEN NOT fetched THEN 'kept' WHEN rows_before IS NULL THEN 'added' ELSE 'replaced' END AS origin,
       coalesce(rows_before, 0) AS rows_before, rows_after, tickers_after
FROM after LEFT JOIN before USING (bucket, dt)
