-- uses: parsed_pages
SELECT page_id, bucket, fetched_at, page_number, fault, CASE WHEN fault IS NULL THEN total_pages END AS total_pages,
       CASE WHEN fault IS NULL THEN len(results) END AS n_records
FROM parsed_pages
