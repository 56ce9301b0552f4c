-- uses: dated_rows
WITH weekly AS (
    SELECT bucket, codigo, date_trunc('week', data_pregao)::DATE AS week, round(stddev_samp(weight), 6) AS volatility
    FROM dated_rows
    WHERE codigo IS NOT NULL
    GROUP BY ALL
    HAVING count(weight) >= 2
), quintiles AS (
    SELECT *, (1 + 5 * (rank() OVER (peers ORDER BY volatility) - 1) // count(*) OVER peers)::INTEGER AS quintile
    FROM weekly
    WINDOW peers AS (PARTITION BY bucket, week)
)
SELECT before.bucket, before.quintile AS from_quintile, after.quintile AS to_quintile, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY before.bucket, before.quintile) AS probability
FROM quintiles AS before
JOIN quintiles AS after ON after.bucket = before.bucket AND after.codigo = before.codigo AND after.week = before.week + 7
GROUP BY before.bucket, before.quintile, after.quintile
