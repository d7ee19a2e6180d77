-- Each order's total, in cents, split over its lines by price in ten-thousandths; the
-- rest goes to the largest part, then the lowest line number, then the lowest supplier.
WITH m AS (
    SELECT l_orderkey, l_suppkey, l_linenumber,
           CAST(round(TRY_CAST(CAST(l_extendedprice AS VARCHAR) AS DECIMAL(38,10)), 4) * 10000 AS HUGEINT) AS w,
           CAST(round(TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38,10)), 2) * 100 AS HUGEINT) AS t
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
), sums AS (
    SELECT *, sum(w) OVER (PARTITION BY l_orderkey) AS d FROM m
), shares AS (
    SELECT *, CASE WHEN d <> 0 THEN (CASE WHEN (t * w < 0) <> (d < 0) THEN -1 ELSE 1 END)
                                    * ((2 * abs(t * w) + abs(d)) // (2 * abs(d))) END AS r
    FROM sums
), ranked AS (
    SELECT *, t - sum(r) OVER (PARTITION BY l_orderkey) AS rest,
           row_number() OVER (
               PARTITION BY l_orderkey
               ORDER BY r IS NULL, abs(r) DESC, l_linenumber ASC NULLS FIRST, l_suppkey ASC NULLS FIRST
           ) AS rn
    FROM shares
)
SELECT l_suppkey, count(*) AS lines,
       CAST(CAST(sum(CASE WHEN rn = 1 THEN r + rest ELSE r END) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS value_total
FROM ranked
GROUP BY l_suppkey
