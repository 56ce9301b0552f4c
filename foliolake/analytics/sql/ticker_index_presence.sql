-- uses: daily_weights
SELECT ticker, data_pregao, count(*) AS n_indexes, avg(weight) AS mean_weight, max(weight) AS max_weight,
       first(bucket ORDER BY weight DESC, bucket) AS top_bucket, count(*) / any_value(all_indexes) AS index_share
FROM (SELECT *, count(DISTINCT bucket) OVER (PARTITION BY data_pregao) AS all_indexes FROM daily_weights)
GROUP BY ALL
