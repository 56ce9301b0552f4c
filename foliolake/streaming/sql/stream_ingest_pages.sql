-- uses: stored_records
SELECT bucket, dt, fetched_at, count(DISTINCT page_number) AS n_pages, count(*) AS n_rows,
       count(DISTINCT codigo) AS n_tickers
FROM stored_records
GROUP BY ALL
