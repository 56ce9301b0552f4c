-- uses: dated_rows
SELECT bucket, codigo AS ticker, latest_day AS data_pregao, count(weight) AS n_values,
       avg(weight) AS media_movel_part_7d, stddev_samp(weight) AS volatilidade_part_7d
FROM (SELECT *, max(data_pregao) OVER (PARTITION BY bucket, codigo) AS latest_day FROM dated_rows) AS dated
WHERE codigo IS NOT NULL AND latest_day - dated.data_pregao <= 6
GROUP BY bucket, codigo, latest_day
