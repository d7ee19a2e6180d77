-- The exact allocation over the typed feeds.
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
), ev AS (
    SELECT DISTINCT id, event_time, group_no, weight FROM event_feed WHERE group_no IS NOT NULL
), totals AS (
    SELECT group_no, max(total_value) AS total_value
    FROM (SELECT DISTINCT group_no, total_value FROM group_feed)
    WHERE group_no IS NOT NULL
    GROUP BY group_no
    HAVING count(*) = 1
), m AS (
    SELECT ev.*, totals.total_value, CAST(totals.total_value * 100 AS HUGEINT) AS t, CAST(ev.weight * 10000 AS HUGEINT) AS w
    FROM ev JOIN totals USING (group_no)
), sums AS (
    SELECT group_no, sum(w) AS d, sum(weight) AS total_weight FROM m GROUP BY group_no
), shares AS (
    SELECT m.*, sums.total_weight,
           CASE WHEN t IS NULL OR w IS NULL OR sums.d IS NULL OR sums.d = 0 THEN NULL
                ELSE (CASE WHEN (t * w < 0) <> (sums.d < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(t * w) + abs(sums.d)) // (2 * abs(sums.d)))
           END AS q
    FROM m JOIN sums USING (group_no)
), rough AS (
    SELECT *, CASE WHEN abs(q) <= 9999999999999999 THEN q END AS r FROM shares
), per_group AS (
    SELECT group_no, max(total_value) AS total_value, max(t) - sum(r) AS residual, count(r) AS shares
    FROM rough GROUP BY group_no
), ranked AS (
    SELECT rough.*, per_group.residual,
           row_number() OVER (
               PARTITION BY group_no
               ORDER BY r IS NULL, abs(r) DESC, event_time ASC NULLS FIRST, id ASC NULLS FIRST, weight ASC NULLS FIRST
           ) AS rn
    FROM rough JOIN per_group USING (group_no)
), final AS (
    SELECT *, CASE WHEN rn = 1 AND r IS NOT NULL AND residual IS NOT NULL THEN r + residual ELSE r END AS v
    FROM ranked
), allocated AS (
    SELECT id, event_time, group_no, weight, total_value, total_weight,
           CAST(CAST(r AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS rough_value,
           CAST(CAST(CASE WHEN abs(v) <= 9999999999999999 THEN v END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS value
    FROM final
)
SELECT id, event_time, group_no, weight, value FROM allocated
