SELECT id, event_time, group_no, weight FROM weighted_events WHERE group_no = 1
