-- uses: snapshot_days
WITH placed AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY bucket, ticker ORDER BY data_pregao) AS absences,
           max(data_pregao) OVER (PARTITION BY bucket) AS latest_day
    FROM holdings JOIN snapshot_days USING (bucket, data_pregao)
)
SELECT bucket, ticker, row_number() OVER (PARTITION BY bucket, ticker ORDER BY absences)::INTEGER AS spell_number,
       min(data_pregao) AS first_day, max(data_pregao) AS last_day, count(*) AS n_snapshots,
       max(data_pregao) = latest_day AS is_open
FROM placed
GROUP BY bucket, ticker, absences, latest_day
