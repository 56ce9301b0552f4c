-- uses: reached_pages
SELECT bucket, fetched_at, page_number, page_id IS NOT NULL AS reached,
       coalesce(fault IS NULL AND len(results) > 0, false) AS taken
FROM (SELECT DISTINCT bucket, fetched_at, page_number FROM portfolio_pages)
LEFT JOIN reached_pages USING (bucket, fetched_at, page_number)
