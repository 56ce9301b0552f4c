-- uses: snapshot_days
WITH in_force AS (
    SELECT bucket, cal_date AS session_date, max(data_pregao) AS data_pregao
    FROM (SELECT *, max(data_pregao) OVER (PARTITION BY bucket) AS latest_day FROM snapshot_days)
    JOIN market_calendar ON is_session AND cal_date BETWEEN data_pregao AND latest_day
    GROUP BY ALL
)
SELECT bucket, session_date, ticker, data_pregao AS snapshot_day, weight,
       (session_date - data_pregao)::INTEGER AS age_days
FROM in_force JOIN holdings USING (bucket, data_pregao)
