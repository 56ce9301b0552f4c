-- uses: corrected_rows
SELECT *, count(*) AS n_copies
FROM (
    SELECT *, 'added' AS change_type FROM (FROM corrected_rows EXCEPT ALL FROM raw_snapshots)
    UNION ALL
    SELECT *, 'removed' FROM (FROM raw_snapshots EXCEPT ALL FROM corrected_rows)
)
WHERE bucket IS NOT NULL
  AND regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dt >= '0001' AND try_cast(dt AS DATE) IS NOT NULL
GROUP BY ALL
