-- uses: dated_rows
WITH late AS (
    SELECT bucket, try_cast(dt AS DATE) AS data_pregao, landed_at, codigo,
           CASE WHEN regexp_full_match(replace(trim(participacao, ' '), '.', ''), '-?[0-9]+(,[0-9]+)?')
                THEN try_cast(replace(replace(participacao, '.', ''), ',', '.') AS DOUBLE) END AS weight
    FROM snapshot_redeliveries
    WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001' AND try_cast(dt AS DATE) IS NOT NULL
), landed AS (
    SELECT bucket, data_pregao, landed_at, codigo AS ticker, weight, false AS is_late FROM dated_rows
    UNION ALL SELECT *, true FROM late
), landings AS (
    SELECT DISTINCT bucket, data_pregao, landed_at, is_late FROM landed
), moments AS (
    SELECT DISTINCT own.bucket, own.data_pregao, landings.landed_at AS instant
    FROM landings AS own JOIN landings
      ON landings.bucket = own.bucket AND own.data_pregao - landings.data_pregao BETWEEN 0 AND 6
), deliveries AS (
    SELECT moments.*, seen.data_pregao AS seen_day, max(seen.landed_at) FILTER (is_late) AS latest
    FROM moments JOIN landings AS seen
      ON seen.bucket = moments.bucket AND moments.data_pregao - seen.data_pregao BETWEEN 0 AND 6 AND seen.landed_at <= instant
    GROUP BY ALL
), known AS (
    SELECT deliveries.bucket, deliveries.data_pregao, instant, ticker,
           coalesce(list_sort(list(weight + 0) FILTER (weight IS NOT NULL)), []) AS weights
    FROM deliveries JOIN landed ON landed.bucket = deliveries.bucket AND landed.data_pregao = seen_day
    WHERE ticker IS NOT NULL AND if(latest IS NULL, NOT is_late AND landed_at <= instant, is_late AND landed_at = latest)
    GROUP BY ALL
    HAVING bool_or(seen_day = deliveries.data_pregao)
), turns AS (
    SELECT * FROM (SELECT DISTINCT bucket, data_pregao, ticker FROM known)
    JOIN moments USING (bucket, data_pregao) LEFT JOIN known USING (bucket, data_pregao, ticker, instant)
    QUALIFY weights IS DISTINCT FROM lag(weights) OVER (PARTITION BY bucket, data_pregao, ticker ORDER BY instant)
)
SELECT bucket, data_pregao, ticker, instant AS known_from,
       lead(instant) OVER (PARTITION BY bucket, data_pregao, ticker ORDER BY instant) AS known_to,
       len(weights) AS n_weights, list_avg(weights) AS media_movel_part_7d,
       list_stddev_samp(weights) AS volatilidade_part_7d
FROM turns
QUALIFY weights IS NOT NULL
