-- The to-the-cent bonus kept to two significant digits, halves to even.
WITH rates AS (SELECT dept, rate_pct FROM dept_rates),
rated AS (
    SELECT e.emp_id, e.name, e.dept, e.yearly_gross_pay,
           coalesce(r.rate_pct, (SELECT rate_pct FROM rates WHERE dept = 'default')) AS rate_pct,
           r.dept IS NULL OR e.dept = 'default' AS is_default
    FROM employees e LEFT JOIN rates r ON e.dept = r.dept
), exact AS (
    SELECT *, CAST(CAST(CAST(yearly_gross_pay AS VARCHAR) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) * CAST(rate_pct * 100 AS HUGEINT) AS n
    FROM rated
), cents AS (
    SELECT *, CASE WHEN n IS NULL THEN NULL ELSE
        (CASE WHEN n < 0 THEN -1 ELSE 1 END) * (abs(n) // 1000000000000
            + CASE WHEN 2 * (abs(n) % 1000000000000) > 1000000000000
                     OR (2 * (abs(n) % 1000000000000) = 1000000000000 AND (abs(n) // 1000000000000) % 2 = 1) THEN 1 ELSE 0 END)
        END AS c
    FROM exact
),
sig AS (
    SELECT *, CAST(pow(10, greatest(length(CAST(abs(c) AS VARCHAR)) - 2, 0)) AS HUGEINT) AS unit FROM cents
), rounded AS (
    SELECT *, (CASE WHEN c < 0 THEN -1 ELSE 1 END) * unit * (abs(c) // unit
            + CASE WHEN 2 * (abs(c) % unit) > unit OR (2 * (abs(c) % unit) = unit AND (abs(c) // unit) % 2 = 1) THEN 1 ELSE 0 END) AS s
    FROM sig
)
SELECT emp_id, name, CAST(CAST(CASE WHEN abs(s) <= 9999999999999999 THEN s END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS bonus FROM rounded
