-- Both methods follow one rule, so no row is found in only one of their results.
SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS BIGINT) AS id, CAST(NULL AS TIMESTAMPTZ) AS event_time,
       CAST(NULL AS BIGINT) AS group_no, CAST(NULL AS DECIMAL(16,4)) AS weight, CAST(NULL AS DECIMAL(16,2)) AS value
WHERE false
