-- Built on the exact integer allocation (cents times ten-thousandths of weight).
WITH ev AS (
    SELECT DISTINCT id, event_time, group_no, weight FROM weighted_events WHERE group_no IS NOT NULL
), totals AS (
    SELECT group_no, max(total_value) AS total_value
    FROM (SELECT DISTINCT group_no, total_value FROM value_groups)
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
),
residuals AS (
    SELECT sum(CAST(CAST(residual AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))) AS residual_total
    FROM per_group WHERE shares > 0 AND residual <> 0
)
SELECT (SELECT count(*) FROM weighted_events) AS input_events,
       CAST((SELECT sum(total_value) FROM value_groups) AS DECIMAL(38,2)) AS input_groups_total,
       CAST((SELECT sum(rough_value) FROM allocated) AS DECIMAL(38,2)) AS rough_total,
       CAST((SELECT residual_total FROM residuals) AS DECIMAL(38,2)) AS residual_total,
       CAST((SELECT sum(value) FROM allocated) AS DECIMAL(38,2)) AS allocated_total,
       (SELECT count(*) FROM allocated) AS output_events
