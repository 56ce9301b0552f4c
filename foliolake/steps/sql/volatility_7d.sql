-- uses: refined_layer
SELECT bucket, ticker, data_pregao, max(volatilidade_part_7d) AS volatilidade_part_7d FROM refined_layer GROUP BY ALL
