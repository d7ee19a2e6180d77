WITH ev AS (SELECT DISTINCT id, event_time, group_no, weight FROM weighted_events),
stats AS (
    SELECT group_no, count(DISTINCT total_value) + max(CASE WHEN total_value IS NULL THEN 1 ELSE 0 END) AS distinct_totals
    FROM value_groups GROUP BY group_no
)
SELECT ev.id, ev.event_time, ev.group_no, ev.weight,
       CASE WHEN ev.group_no IS NULL THEN 'null_group' WHEN s.distinct_totals IS NULL THEN 'no_total' ELSE 'conflicting_total' END AS reason
FROM ev LEFT JOIN stats s ON ev.group_no = s.group_no
WHERE ev.group_no IS NULL OR s.distinct_totals IS NULL OR s.distinct_totals > 1
