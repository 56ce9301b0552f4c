-- uses: fetched_records
SELECT bucket, fetched_at, page_number, codigo AS cod, acao AS asset, tipo AS type, participacao AS part,
       qtd_teorica AS theoricalQty
FROM fetched_records
