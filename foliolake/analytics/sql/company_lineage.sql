WITH RECURSIVE names AS (
    SELECT DISTINCT codigo AS ticker, nullif(trim(acao, ' '), '') AS name FROM raw_snapshots WHERE codigo IS NOT NULL
), reached AS (
    SELECT ticker, ticker AS relative FROM names
    UNION
    SELECT reached.ticker, other.ticker
    FROM reached JOIN names AS own ON own.ticker = relative JOIN names AS other ON other.name = own.name
)
SELECT reached.ticker, min(relative) AS lineage_id, count(DISTINCT relative) AS n_tickers,
       count(DISTINCT name) AS n_names
FROM reached JOIN names ON names.ticker = relative
GROUP BY ALL
