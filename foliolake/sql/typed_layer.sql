-- Every raw row with its day, weight and quantity, each null if it cannot be read.
-- uses: layer
SELECT *,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001'
            THEN try_cast(dt AS DATE) END AS data_pregao,
       CASE WHEN regexp_full_match(replace(trim(participacao, ' '), '.', ''), '-?[0-9]+(,[0-9]+)?')
            THEN try_cast(replace(replace(participacao, '.', ''), ',', '.') AS DOUBLE) END AS weight,
       CASE WHEN regexp_full_match(replace(trim(qtd_teorica, ' '), '.', ''), '-?[0-9]+')
            THEN try_cast(replace(qtd_teorica, '.', '') AS BIGINT) END AS quantity
FROM layer
