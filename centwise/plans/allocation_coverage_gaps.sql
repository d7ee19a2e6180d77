WITH ev AS (SELECT DISTINCT id, event_time, group_no, weight FROM weighted_events),
counts AS (SELECT group_no, count(*) AS events FROM ev GROUP BY group_no),
stats AS (
    SELECT group_no, count(DISTINCT total_value) + max(CASE WHEN total_value IS NULL THEN 1 ELSE 0 END) AS distinct_totals
    FROM value_groups GROUP BY group_no
)
SELECT coalesce(c.group_no, s.group_no) AS group_no,
       CASE WHEN c.events IS NULL THEN 'no_events' WHEN s.distinct_totals IS NULL THEN 'no_total' ELSE 'conflicting_total' END AS reason,
       coalesce(c.events, 0) AS events
FROM (SELECT * FROM counts WHERE group_no IS NOT NULL) c FULL OUTER JOIN stats s ON c.group_no = s.group_no
WHERE c.events IS NULL OR s.distinct_totals IS NULL OR s.distinct_totals > 1
UNION ALL
SELECT NULL AS group_no, 'null_group' AS reason, events FROM counts WHERE group_no IS NULL
