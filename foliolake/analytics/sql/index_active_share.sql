-- uses: daily_weights
WITH shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY bucket, data_pregao) AS share,
           (SELECT bucket FROM raw_snapshots GROUP BY bucket ORDER BY count(*) DESC, bucket LIMIT 1) AS benchmark
    FROM daily_weights
    WHERE weight > 0
), yardstick AS (
    SELECT data_pregao, ticker, share AS benchmark_share FROM shares WHERE bucket = benchmark
)
-- Half of all absolute differences, the benchmark's other tickers included.
SELECT bucket, data_pregao, benchmark, count(*) AS n_tickers, count(benchmark_share) AS n_in_benchmark,
       (sum(abs(share - coalesce(benchmark_share, 0))) + 1 - coalesce(sum(benchmark_share), 0)) / 2 AS active_share
FROM shares LEFT JOIN yardstick USING (data_pregao, ticker)
WHERE bucket <> benchmark AND data_pregao IN (SELECT data_pregao FROM yardstick)
GROUP BY ALL
