SELECT 'weighted_events' AS table_name, count(*) AS rows FROM weighted_events
UNION ALL
SELECT 'value_groups' AS table_name, count(*) AS rows FROM value_groups
UNION ALL
SELECT 'group_feed_raw' AS table_name, count(*) AS rows FROM group_feed_raw
UNION ALL
SELECT 'event_feed_raw' AS table_name, count(*) AS rows FROM event_feed_raw
UNION ALL
SELECT 'employees' AS table_name, count(*) AS rows FROM employees
UNION ALL
SELECT 'dept_rates' AS table_name, count(*) AS rows FROM dept_rates
UNION ALL
SELECT 'text_lines' AS table_name, count(*) AS rows FROM text_lines
UNION ALL
SELECT 'languages' AS table_name, count(*) AS rows FROM languages
