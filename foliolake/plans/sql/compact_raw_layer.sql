-- uses: dated_rows
SELECT bucket, data_pregao AS dt, count(DISTINCT file_name) AS files_before, count(*) AS rows_before,
       count(*) FILTER (NOT newest) AS rows_superseded,
       count(*) FILTER (newest AND copy_number > 1) AS rows_repeated,
       count(*) FILTER (newest AND copy_number = 1) AS rows_after
FROM (
    SELECT *, landed_at = max(landed_at) OVER (PARTITION BY bucket, dt) AS newest,
           row_number() OVER (PARTITION BY bucket, dt, landed_at, codigo, acao, tipo, participacao, qtd_teorica)
               AS copy_number
    FROM dated_rows
)
GROUP BY bucket, data_pregao
