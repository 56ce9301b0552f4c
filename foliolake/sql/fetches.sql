-- Every fetch with its outcome.
-- uses: fetched_records
WITH contents AS (
    SELECT bucket, fetched_at, count(*) AS n_records,
           least(count(codigo), count(acao), count(tipo), count(participacao), count(qtd_teorica)) AS rarest
    FROM fetched_records
    GROUP BY ALL
), judged AS (
    SELECT bucket, fetched_at, fetched_at::DATE AS dt,
           CASE WHEN final.page_id IS NULL THEN 'missing_page' ELSE final.fault END AS page_fault,
           coalesce(n_records, 0) AS n_records,
           coalesce(page_fault, CASE WHEN rarest IS NULL THEN 'empty' WHEN rarest = 0 THEN 'missing_field' END)
               AS rejection
    FROM (SELECT DISTINCT bucket, fetched_at FROM portfolio_pages)
    LEFT JOIN (SELECT * FROM reached_pages WHERE ends_fetch) AS final USING (bucket, fetched_at)
    LEFT JOIN contents USING (bucket, fetched_at)
)
SELECT bucket, fetched_at, dt,
       CASE WHEN rejection IS NOT NULL THEN rejection
            WHEN fetched_at = max(fetched_at) OVER (PARTITION BY bucket, dt, rejection) THEN 'stored'
            ELSE 'superseded' END AS outcome,
       CASE WHEN page_fault IS NULL THEN n_records END AS n_records
FROM judged
