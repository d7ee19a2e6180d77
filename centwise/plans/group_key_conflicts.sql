WITH stats AS (
    SELECT group_no, count(*) AS rows, count(DISTINCT total_value) + max(CASE WHEN total_value IS NULL THEN 1 ELSE 0 END) AS distinct_totals
    FROM value_groups GROUP BY group_no
)
SELECT group_no, rows, distinct_totals, distinct_totals > 1 AS conflicting FROM stats WHERE rows > 1
