-- uses: dated_rows
SELECT bucket, codigo AS ticker,
       first_value(codigo) OVER (PARTITION BY bucket, upper(trim(codigo, ' ')) ORDER BY count(*) DESC, codigo) AS usual_ticker,
       count(*) AS n_rows, min(data_pregao) AS first_day, max(data_pregao) AS last_day
FROM dated_rows
WHERE codigo IS NOT NULL
GROUP BY bucket, codigo
QUALIFY ticker <> usual_ticker
