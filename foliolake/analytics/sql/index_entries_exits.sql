-- uses: snapshot_days
WITH sides AS (
    SELECT bucket, data_pregao, ticker, previous_day, 'entry' AS change_type, weight
    FROM holdings JOIN snapshot_days USING (bucket, data_pregao)
    WHERE previous_day IS NOT NULL
    UNION ALL
    SELECT days.bucket, days.data_pregao, ticker, previous_day, 'exit', weight
    FROM holdings JOIN snapshot_days AS days ON days.bucket = holdings.bucket AND previous_day = holdings.data_pregao
)
SELECT * FROM sides QUALIFY count(*) OVER (PARTITION BY bucket, data_pregao, ticker) = 1
