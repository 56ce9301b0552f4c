-- The records of every page that a fetch takes in.
-- uses: reached_pages
SELECT bucket, fetched_at, page_number,
       record ->> 'cod' AS codigo, record ->> 'asset' AS acao, record ->> 'type' AS tipo,
       record ->> 'part' AS participacao, record ->> 'theoricalQty' AS qtd_teorica
FROM (SELECT *, unnest(results) AS record FROM reached_pages WHERE fault IS NULL)
