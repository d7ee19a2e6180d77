SELECT CAST(id AS VARCHAR) AS id,
       strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS event_time,
       CAST(group_no AS VARCHAR) AS group_no,
       CAST(weight AS VARCHAR) AS weight
FROM weighted_events
