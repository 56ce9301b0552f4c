-- uses: dated_rows
WITH flags AS (
    SELECT bucket, codigo AS ticker, data_pregao,
           max(upper(list_filter(string_split(tipo, ' ')[2:], lambda word: word SIMILAR TO '[Ee][A-Za-z]{1,3}')[1])) AS flag
    FROM dated_rows
    WHERE codigo IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, data_pregao) AS n_indexes,
           dense_rank() OVER (PARTITION BY ticker ORDER BY data_pregao) AS day_number
    FROM flags
), flagged AS (
    SELECT ticker, flag, data_pregao,
           day_number - row_number() OVER (PARTITION BY ticker, flag ORDER BY data_pregao) AS period
    FROM placed
    WHERE flag IS NOT NULL
    GROUP BY ticker, flag, data_pregao, day_number, n_indexes
    HAVING 2 * count(*) > n_indexes
)
SELECT ticker, flag AS payout_flag, min(data_pregao) AS first_day, max(data_pregao) AS last_day, count(*) AS n_days
FROM flagged
GROUP BY ticker, flag, period
