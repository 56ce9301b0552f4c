-- uses: refined_layer
SELECT bucket, ticker, data_pregao, max(media_movel_part_7d) AS media_movel_part_7d FROM refined_layer GROUP BY ALL
