-- uses: before_and_after as layer, refined_layer
WITH lines AS (
    SELECT bucket[:3] AS side, bucket[4:] AS bucket, data_pregao,
           {'t': ticker, 'n': nome_empresa, 'c': tipo_acao, 'w': percentual_part, 'q': qtd_teorica} AS line,
           count(*) AS n, max(media_movel_part_7d) AS average, max(volatilidade_part_7d) AS volatility,
           max(total_qtd_por_tipo) AS total, max(contagem_papeis_tipo) AS tickers
    FROM refined_layer
    GROUP BY refined_layer.bucket, data_pregao, line
), compared AS (
    SELECT bucket, data_pregao, coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new, least(n_old, n_new) AS n_common,
           abs(new.average - old.average) AS average_shift, abs(new.volatility - old.volatility) AS volatility_shift,
           old.total IS DISTINCT FROM new.total OR old.tickers <> new.tickers
               OR (old.average IS NULL) <> (new.average IS NULL) OR (old.volatility IS NULL) <> (new.volatility IS NULL)
               OR average_shift > 1e-9 * greatest(abs(old.average), 1)
               OR volatility_shift > 1e-9 * greatest(old.volatility, 1) AS restated
    FROM (SELECT * FROM lines WHERE side = 'old') AS old
    FULL JOIN (SELECT * FROM lines WHERE side = 'new') AS new USING (bucket, data_pregao, line)
)
SELECT bucket, data_pregao, sum(n_old - n_common)::BIGINT AS rows_removed, sum(n_new - n_common)::BIGINT AS rows_added,
       sum(if(restated, n_common, 0))::BIGINT AS rows_restated,
       max(average_shift) AS max_average_shift, max(volatility_shift) AS max_volatility_shift
FROM compared
GROUP BY ALL
HAVING rows_removed + rows_added + rows_restated > 0
