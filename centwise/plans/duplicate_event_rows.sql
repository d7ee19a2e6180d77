SELECT id, count(*) AS copies,
       count(DISTINCT (id, event_time, group_no, weight)) = 1 AS identical
FROM weighted_events GROUP BY id HAVING count(*) > 1
