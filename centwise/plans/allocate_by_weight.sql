-- Exact allocation of each group's total over its events by weight, to the cent,
-- halves away from zero; the whole residual goes to the largest |share|, then the
-- earliest event_time, then the lowest id (nulls first). Integer arithmetic in
-- cents and ten-thousandths of weight, so every share is rounded once.
WITH ev AS (
    SELECT DISTINCT id, event_time, group_no, weight FROM weighted_events WHERE group_no IS NOT NULL
), totals AS (
    SELECT group_no, max(total_value) AS total_value
    FROM (SELECT DISTINCT group_no, total_value FROM value_groups)
    GROUP BY group_no
    HAVING count(*) = 1
), m AS (
    SELECT ev.*, CAST(totals.total_value * 100 AS HUGEINT) AS t, CAST(ev.weight * 10000 AS HUGEINT) AS w
    FROM ev JOIN totals USING (group_no)
), sums AS (
    SELECT group_no, sum(w) AS d FROM m GROUP BY group_no
), shares AS (
    SELECT m.*,
           CASE WHEN t IS NULL OR w IS NULL OR sums.d IS NULL OR sums.d = 0 THEN NULL
                ELSE (CASE WHEN (t * w < 0) <> (sums.d < 0) THEN -1 ELSE 1 END)
                     * ((2 * abs(t * w) + abs(sums.d)) // (2 * abs(sums.d)))
           END AS q
    FROM m JOIN sums USING (group_no)
), rough AS (
    SELECT *, CASE WHEN abs(q) <= 9999999999999999 THEN q END AS r FROM shares
), per_group AS (
    SELECT group_no, max(t) - sum(r) AS residual FROM rough GROUP BY group_no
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
)
SELECT id, event_time, group_no, weight,
       CAST(CAST(CASE WHEN abs(v) <= 9999999999999999 THEN v END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS value
FROM final
