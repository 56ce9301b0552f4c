-- uses: holdings
WITH good AS (
    SELECT * FROM holdings WHERE weight BETWEEN 0 AND 100
), neighbours AS (
    SELECT gap.bucket, gap.ticker, gap.data_pregao, gap.weight,
           max(good.data_pregao) FILTER (good.data_pregao < gap.data_pregao) AS day_before,
           min(good.data_pregao) FILTER (good.data_pregao > gap.data_pregao) AS day_after,
           arg_max(good.weight, good.data_pregao) FILTER (good.data_pregao < gap.data_pregao) AS earlier,
           arg_min(good.weight, good.data_pregao) FILTER (good.data_pregao > gap.data_pregao) AS later
    FROM holdings AS gap
    LEFT JOIN good ON good.bucket = gap.bucket AND good.ticker = gap.ticker
    WHERE gap.weight IS NULL OR gap.weight NOT BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT bucket, ticker, data_pregao, weight,
       coalesce((earlier * (day_after - data_pregao) + later * (data_pregao - day_before)) / (day_after - day_before),
                earlier, later) AS estimate,
       day_before, day_after
FROM neighbours
