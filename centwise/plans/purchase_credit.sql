-- Events between two purchases of a user share the number of purchases before them.
WITH known AS (
    SELECT DISTINCT event_id, ts, user_id, event_type, CASE WHEN isfinite(value) THEN value END AS value, props
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), placed AS (
    SELECT *, coalesce(event_type = 'purchase', false) AS bought,
           row_number() OVER (
               PARTITION BY user_id
               ORDER BY ts, coalesce(event_type = 'purchase', false), event_id NULLS FIRST, event_type NULLS FIRST, value NULLS FIRST
           ) AS place
    FROM known
), parts AS (
    SELECT *, sum(bought::INT) OVER (PARTITION BY user_id ORDER BY place) - bought::INT AS part FROM placed
), purchases AS (
    SELECT user_id, part, event_id AS purchase_id,
           CAST(round(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS total
    FROM parts WHERE bought
), credited AS (
    SELECT p.user_id, purchase_id, t.event_id, t.event_type, total,
           greatest(count(t.place) OVER (PARTITION BY p.user_id, p.part), 1) AS n,
           row_number() OVER (PARTITION BY p.user_id, p.part ORDER BY t.place) AS nth
    FROM purchases p LEFT JOIN parts t ON p.user_id = t.user_id AND p.part = t.part AND NOT t.bought
), shares AS (
    SELECT *, sign(total)::HUGEINT * ((2 * abs(total) + n) // (2 * n)) AS share FROM credited
)
SELECT user_id, purchase_id, event_id, event_type,
       CAST(CAST(CASE WHEN abs(total) < 10000000000000000 THEN share + CASE WHEN nth = 1 THEN total - n * share ELSE 0 END END AS DECIMAL(36,0)) * 0.01
            AS DECIMAL(16,2)) AS value
FROM shares
