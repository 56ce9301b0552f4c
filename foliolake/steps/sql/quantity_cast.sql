-- uses: typed_layer
SELECT bucket, dt, codigo, qtd_teorica, quantity AS brazilian,
       CASE WHEN regexp_full_match(qtd_teorica, ' *-?[0-9]+ *') THEN try_cast(qtd_teorica AS BIGINT) END AS plain
FROM typed_layer
