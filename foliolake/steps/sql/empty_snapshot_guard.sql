-- uses: fetches, dated_rows
SELECT bucket, data_pregao, count(file_name) AS rows_left
FROM (SELECT bucket, dt AS data_pregao FROM fetches GROUP BY ALL HAVING NOT bool_or(outcome = 'stored'))
LEFT JOIN dated_rows USING (bucket, data_pregao)
GROUP BY ALL
