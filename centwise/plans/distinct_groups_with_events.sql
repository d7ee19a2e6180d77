SELECT DISTINCT group_no FROM weighted_events WHERE group_no IS NOT NULL ORDER BY group_no
