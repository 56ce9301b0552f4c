-- Every landed page with its fault, its page count and its records.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM portfolio_pages
), checked AS (
    SELECT *,
           coalesce(
               json_type(document) = 'OBJECT'
               AND coalesce(json_type(document, '$.page'), 'NULL') IN ('OBJECT', 'NULL')
               AND coalesce(json_type(document, '$.page.totalPages'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
               AND coalesce(json_type(document, '$.results'), 'NULL') IN ('ARRAY', 'NULL')
               AND list_has_all(['OBJECT'], json_type(document, '$.results[*]'))
               AND list_has_all(['VARCHAR', 'NULL'], flatten([
                   json_type(document, '$.results[*].cod'), json_type(document, '$.results[*].asset'),
                   json_type(document, '$.results[*].type'), json_type(document, '$.results[*].part'),
                   json_type(document, '$.results[*].theoricalQty')
               ])),
               false
           ) AS well_formed
    FROM documents
)
SELECT page_id, bucket, fetched_at, page_number,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN NOT well_formed THEN 'bad_body' END AS fault,
       coalesce(try_cast(document ->> '$.page.totalPages' AS INTEGER), 1) AS total_pages,
       coalesce(json_extract(document, '$.results[*]'), []) AS results
FROM checked
