-- uses: snapshot_days
WITH placed AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY bucket, ticker ORDER BY data_pregao) AS absences,
           max(day_number) OVER (PARTITION BY bucket) AS latest
    FROM holdings JOIN snapshot_days USING (bucket, data_pregao)
), spells AS (
    SELECT bucket, max(day_number) < latest AS exited, count(*) - if(exited, 0, 1) AS length
    FROM placed
    GROUP BY bucket, ticker, absences, latest
    HAVING min(day_number) > 1
), points AS (
    SELECT bucket, n_snapshots, count(*) AS n_at_risk, count(*) FILTER (exited AND length = n_snapshots) AS n_exits
    FROM (SELECT DISTINCT bucket, length AS n_snapshots FROM spells WHERE length > 0) JOIN spells USING (bucket)
    WHERE length >= n_snapshots
    GROUP BY ALL
)
SELECT *, product(1 - n_exits / n_at_risk) OVER (PARTITION BY bucket ORDER BY n_snapshots) AS survival FROM points
