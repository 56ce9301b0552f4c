-- uses: typed_layer
WITH readings AS (
    SELECT bucket, 'participacao' AS field, participacao AS text, weight AS brazilian,
           CASE WHEN regexp_full_match(trim(text, ' '), '-?[0-9]+(\.[0-9]+)?') THEN try_cast(text AS DOUBLE) END AS plain
    FROM typed_layer
    UNION ALL
    SELECT bucket, 'qtd_teorica', qtd_teorica, quantity,
           CASE WHEN regexp_full_match(trim(qtd_teorica, ' '), '-?[0-9]+') THEN try_cast(qtd_teorica AS BIGINT) END
    FROM typed_layer
)
SELECT bucket, field, count(*) AS n_rows, count(*) - count(text) AS n_null, count(plain) AS n_plain,
       count(brazilian) AS n_brazilian, count(text) - count(coalesce(plain, brazilian)) AS n_neither,
       count(*) FILTER (plain <> brazilian) AS n_ambiguous,
       count(*) FILTER (brazilian < -2147483648 OR brazilian > 2147483647) AS n_beyond_int32
FROM readings
GROUP BY ALL
