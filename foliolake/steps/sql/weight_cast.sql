-- uses: typed_layer
SELECT bucket, dt, codigo, participacao, weight AS brazilian,
       CASE WHEN regexp_full_match(participacao, ' *-?[0-9]+(\.[0-9]+)? *') THEN try_cast(participacao AS DOUBLE) END
           AS plain
FROM typed_layer
