WITH group_feed AS (
    SELECT CASE WHEN regexp_matches(trim(group_no, E' \t\n\r\f\v'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(group_no, E' \t\n\r\f\v') AS BIGINT) END AS group_no,
           CASE WHEN regexp_matches(trim(total_value, E' \t\n\r\f\v'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(total_value, E' \t\n\r\f\v') AS DECIMAL(16,2)) END AS total_value,
           group_no AS raw_group_no, total_value AS raw_total_value
    FROM group_feed_raw
), event_feed AS (
    SELECT CASE WHEN regexp_matches(trim(id, E' \t\n\r\f\v'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(id, E' \t\n\r\f\v') AS BIGINT) END AS id,
           CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ) END AS event_time,
           CASE WHEN regexp_matches(trim(group_no, E' \t\n\r\f\v'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(group_no, E' \t\n\r\f\v') AS BIGINT) END AS group_no,
           CASE WHEN regexp_matches(trim(weight, E' \t\n\r\f\v'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(weight, E' \t\n\r\f\v') AS DECIMAL(16,4)) END AS weight,
           id AS raw_id, event_time AS raw_event_time, group_no AS raw_group_no, weight AS raw_weight
    FROM event_feed_raw
),
fails AS (
    SELECT 'group_feed_raw' AS table_name, 'group_no' AS column_name, raw_group_no AS raw_text FROM group_feed WHERE raw_group_no IS NOT NULL AND group_no IS NULL
    UNION ALL SELECT 'group_feed_raw', 'total_value', raw_total_value FROM group_feed WHERE raw_total_value IS NOT NULL AND total_value IS NULL
    UNION ALL SELECT 'event_feed_raw', 'id', raw_id FROM event_feed WHERE raw_id IS NOT NULL AND id IS NULL
    UNION ALL SELECT 'event_feed_raw', 'event_time', raw_event_time FROM event_feed WHERE raw_event_time IS NOT NULL AND event_time IS NULL
    UNION ALL SELECT 'event_feed_raw', 'group_no', raw_group_no FROM event_feed WHERE raw_group_no IS NOT NULL AND group_no IS NULL
    UNION ALL SELECT 'event_feed_raw', 'weight', raw_weight FROM event_feed WHERE raw_weight IS NOT NULL AND weight IS NULL
)
SELECT table_name, column_name, raw_text, count(*) AS rows FROM fails GROUP BY 1, 2, 3
