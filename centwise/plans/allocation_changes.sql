-- The exact allocation of all events and of those before the cutoff, and where they differ.
WITH ev AS (
    SELECT DISTINCT run, id, event_time, group_no, weight
    FROM weighted_events, (VALUES ('earlier'), ('current')) AS runs(run)
    WHERE group_no IS NOT NULL AND (run = 'current' OR event_time < TIMESTAMP '2026-04-14 00:00:00')
), totals AS (
    SELECT group_no, max(total_value) AS total_value
    FROM (SELECT DISTINCT group_no, total_value FROM value_groups)
    GROUP BY group_no
    HAVING count(*) = 1
), m AS (
    SELECT ev.*, CAST(totals.total_value * 100 AS HUGEINT) AS t, CAST(ev.weight * 10000 AS HUGEINT) AS w
    FROM ev JOIN totals USING (group_no)
), sums AS (
    SELECT run, group_no, sum(w) AS d FROM m GROUP BY run, group_no
), shares AS (
    SELECT m.*,
           CASE WHEN t IS NULL OR w IS NULL OR sums.d IS NULL OR sums.d = 0 THEN NULL
                ELSE (CASE WHEN (t * w < 0) <> (sums.d < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(t * w) + abs(sums.d)) // (2 * abs(sums.d)))
           END AS q
    FROM m JOIN sums USING (run, group_no)
), rough AS (
    SELECT *, CASE WHEN abs(q) <= 9999999999999999 THEN q END AS r FROM shares
), per_group AS (
    SELECT run, group_no, max(t) - sum(r) AS residual FROM rough GROUP BY run, group_no
), ranked AS (
    SELECT rough.*, per_group.residual,
           row_number() OVER (
               PARTITION BY run, group_no
               ORDER BY r IS NULL, abs(r) DESC, event_time ASC NULLS FIRST, id ASC NULLS FIRST, weight ASC NULLS FIRST
           ) AS rn
    FROM rough JOIN per_group USING (run, group_no)
), final AS (
    SELECT *, CASE WHEN rn = 1 AND r IS NOT NULL AND residual IS NOT NULL THEN r + residual ELSE r END AS v
    FROM ranked
), allocated AS (
    SELECT run, id, event_time, group_no, weight,
           CAST(CAST(CASE WHEN abs(v) <= 9999999999999999 THEN v END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS value
    FROM final
)
SELECT c.id, c.event_time, c.group_no, c.weight, e.value AS earlier_value, c.value,
       CASE WHEN e.id IS NULL THEN 'new' ELSE 'changed' END AS kind
FROM (SELECT * FROM allocated WHERE run = 'current') c
LEFT JOIN (SELECT * FROM allocated WHERE run = 'earlier') e ON c.id = e.id
WHERE e.id IS NULL OR c.value IS DISTINCT FROM e.value
