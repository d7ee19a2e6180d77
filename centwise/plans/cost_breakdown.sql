-- A cost of 1,000,000.00 split by weight over regions, nations and customers; all amounts in cents until the end.
WITH customers AS (
    SELECT n_regionkey AS region, n_nationkey AS nation, c_custkey AS customer, sum(price) AS w
    FROM (SELECT o_custkey, CAST(round(TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS price FROM orders)
    JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE abs(price) < 10000000000000000
    GROUP BY ALL
), region_shares AS (
    SELECT n.*, cents AS total, sum(n.w) OVER (PARTITION BY n.parent) AS d,
           CASE WHEN d <> 0 THEN (CASE WHEN (cents * n.w < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * abs(cents * n.w) + abs(d)) // (2 * abs(d))) END AS r
    FROM (SELECT NULL::INT AS parent, region AS node, sum(w)::HUGEINT AS w FROM customers GROUP BY ALL) n
    JOIN (SELECT NULL::INT AS node, 100000000::HUGEINT AS cents) a ON n.parent IS NOT DISTINCT FROM a.node
), region_parts AS (
    SELECT node, parent, w,
           (r + CASE WHEN row_number() OVER (PARTITION BY parent ORDER BY abs(r) DESC NULLS LAST, node) = 1
                     THEN total - sum(r) OVER (PARTITION BY parent) ELSE 0 END)::HUGEINT AS cents
    FROM region_shares
), nation_shares AS (
    SELECT n.*, cents AS total, sum(n.w) OVER (PARTITION BY n.parent) AS d,
           CASE WHEN d <> 0 THEN (CASE WHEN (cents * n.w < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * abs(cents * n.w) + abs(d)) // (2 * abs(d))) END AS r
    FROM (SELECT region AS parent, nation AS node, sum(w)::HUGEINT AS w FROM customers GROUP BY ALL) n
    JOIN region_parts a ON n.parent IS NOT DISTINCT FROM a.node
), nation_parts AS (
    SELECT node, parent, w,
           (r + CASE WHEN row_number() OVER (PARTITION BY parent ORDER BY abs(r) DESC NULLS LAST, node) = 1
                     THEN total - sum(r) OVER (PARTITION BY parent) ELSE 0 END)::HUGEINT AS cents
    FROM nation_shares
), customer_shares AS (
    SELECT n.*, cents AS total, sum(n.w) OVER (PARTITION BY n.parent) AS d,
           CASE WHEN d <> 0 THEN (CASE WHEN (cents * n.w < 0) <> (d < 0) THEN -1 ELSE 1 END) * ((2 * abs(cents * n.w) + abs(d)) // (2 * abs(d))) END AS r
    FROM (SELECT nation AS parent, customer AS node, sum(w)::HUGEINT AS w FROM customers GROUP BY ALL) n
    JOIN nation_parts a ON n.parent IS NOT DISTINCT FROM a.node
), customer_parts AS (
    SELECT node, parent, w,
           (r + CASE WHEN row_number() OVER (PARTITION BY parent ORDER BY abs(r) DESC NULLS LAST, node) = 1
                     THEN total - sum(r) OVER (PARTITION BY parent) ELSE 0 END)::HUGEINT AS cents
    FROM customer_shares
)
SELECT 'region' AS level, node::BIGINT AS node_key, parent::BIGINT AS parent_key,
       CAST(w::DECIMAL(36,0) * 0.01 AS DECIMAL(38,2)) AS weight, CAST(cents::DECIMAL(36,0) * 0.01 AS DECIMAL(16,2)) AS amount
FROM region_parts
UNION ALL
SELECT 'nation' AS level, node::BIGINT AS node_key, parent::BIGINT AS parent_key,
       CAST(w::DECIMAL(36,0) * 0.01 AS DECIMAL(38,2)) AS weight, CAST(cents::DECIMAL(36,0) * 0.01 AS DECIMAL(16,2)) AS amount
FROM nation_parts
UNION ALL
SELECT 'customer' AS level, node::BIGINT AS node_key, parent::BIGINT AS parent_key,
       CAST(w::DECIMAL(36,0) * 0.01 AS DECIMAL(38,2)) AS weight, CAST(cents::DECIMAL(36,0) * 0.01 AS DECIMAL(16,2)) AS amount
FROM customer_parts
