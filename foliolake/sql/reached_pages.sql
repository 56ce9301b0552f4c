-- The pages that a fetch gets to, found by turning them one at a time.
-- uses: parsed_pages
WITH RECURSIVE latest AS (
    SELECT *, fault IS NOT NULL OR len(results) = 0 OR page_number >= total_pages AS ends_fetch
    FROM parsed_pages
    QUALIFY page_id = max(page_id) OVER (PARTITION BY bucket, fetched_at, page_number)
), walk AS (
    SELECT * FROM latest WHERE page_number = 1
    UNION ALL
    SELECT latest.*
    FROM walk JOIN latest USING (bucket, fetched_at)
    WHERE NOT walk.ends_fetch AND latest.page_number = walk.page_number + 1
)
SELECT * FROM walk
