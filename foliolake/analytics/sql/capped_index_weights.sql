-- Cap whatever is too heavy, rescale the rest, and repeat. Ten steps can cap ten tickers, which is all that fit.
-- uses: daily_weights
WITH RECURSIVE steps AS (
    SELECT *, greatest(10, 100 / count(*) OVER (PARTITION BY bucket, data_pregao)) AS cap,
           0::DOUBLE AS scaled, 0 AS step
    FROM daily_weights
    WHERE weight > 0
    UNION ALL
    SELECT bucket, data_pregao, ticker, weight, cap,
           CASE WHEN scaled >= cap THEN cap
                ELSE weight * (100 - cap * count(*) FILTER (scaled >= cap) OVER snapshot)
                     / sum(weight) FILTER (scaled < cap) OVER snapshot END,
           step + 1
    FROM steps
    WHERE step < 11
    WINDOW snapshot AS (PARTITION BY bucket, data_pregao)
)
SELECT bucket, data_pregao, ticker, weight, least(scaled, cap) AS capped_weight FROM steps WHERE step = 11
