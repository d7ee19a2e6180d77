SELECT id, strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS event_time_text FROM weighted_events
