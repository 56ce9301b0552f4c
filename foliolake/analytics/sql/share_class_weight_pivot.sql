-- uses: dated_rows
SELECT bucket, data_pregao,
       coalesce(sum(weight) FILTER (word = 'ON'), 0) AS common_weight,
       coalesce(sum(weight) FILTER (word LIKE 'PN%'), 0) AS preferred_weight,
       coalesce(sum(weight) FILTER (word = 'UNT'), 0) AS unit_weight,
       coalesce(sum(weight) FILTER (word NOT IN ('ON', 'UNT') AND word NOT LIKE 'PN%'), 0) AS other_weight
FROM (SELECT *, upper(split_part(trim(coalesce(tipo, ''), ' '), ' ', 1)) AS word FROM dated_rows)
GROUP BY ALL
