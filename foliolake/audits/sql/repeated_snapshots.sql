-- uses: dated_rows
WITH contents AS (
    SELECT bucket, data_pregao, list_sort(list(DISTINCT (codigo, weight, quantity))) AS content
    FROM dated_rows
    GROUP BY ALL
), compared AS (
    SELECT *, lag(data_pregao) OVER days AS previous_day, content IS NOT DISTINCT FROM lag(content) OVER days AS repeats
    FROM contents
    WINDOW days AS (PARTITION BY bucket ORDER BY data_pregao)
)
SELECT bucket, data_pregao, previous_day,
       max(data_pregao) FILTER (NOT repeats) OVER (PARTITION BY bucket ORDER BY data_pregao) AS original_day,
       len(content) AS n_holdings, is_session
FROM compared LEFT JOIN market_calendar ON cal_date = data_pregao
QUALIFY repeats
