-- uses: reached_pages
SELECT bucket, fetched_at, page_number, total_pages, len(results) AS n_records,
       sum(len(results)) OVER (PARTITION BY bucket, fetched_at ORDER BY page_number)::BIGINT AS running_total
FROM reached_pages
WHERE fault IS NULL AND len(results) > 0
