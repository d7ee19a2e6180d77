WITH ev AS (SELECT DISTINCT id, event_time, group_no, weight FROM weighted_events WHERE group_no IS NOT NULL)
SELECT group_no, count(*) AS events, count(*) FILTER (WHERE weight IS NULL) AS null_weights,
       CAST(sum(weight) AS DECIMAL(26,4)) AS total_weight
FROM ev GROUP BY group_no
