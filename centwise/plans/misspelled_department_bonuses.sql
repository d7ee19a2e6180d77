-- Departments without a rate that have one under another letter case or without their
-- surrounding spaces: the bonus at the default rate and at the matching one.
WITH matched AS (
    SELECT e.emp_id, e.dept, r.dept AS rate_dept, e.yearly_gross_pay,
           (SELECT rate_pct FROM dept_rates WHERE dept = 'default') AS default_pct, r.rate_pct AS matched_pct
    FROM employees e JOIN dept_rates r ON lower(trim(e.dept)) = lower(trim(r.dept)) AND r.dept <> 'default'
    WHERE e.dept NOT IN (SELECT dept FROM dept_rates)
), exact AS (
    SELECT *, CAST(CAST(CAST(yearly_gross_pay AS VARCHAR) AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) AS pay FROM matched
), products AS (
    SELECT *, pay * CAST(default_pct * 100 AS HUGEINT) AS n, pay * CAST(matched_pct * 100 AS HUGEINT) AS m FROM exact
), cents AS (
    SELECT *, sign(n) * (abs(n) // 1000000000000 + CASE WHEN 2 * (abs(n) % 1000000000000) + (abs(n) // 1000000000000) % 2 > 1000000000000 THEN 1 ELSE 0 END) AS b,
              sign(m) * (abs(m) // 1000000000000 + CASE WHEN 2 * (abs(m) % 1000000000000) + (abs(m) // 1000000000000) % 2 > 1000000000000 THEN 1 ELSE 0 END) AS c
    FROM products
)
SELECT emp_id, dept, rate_dept,
       CAST(CAST(CASE WHEN abs(b) <= 9999999999999999 THEN b END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS bonus,
       CAST(CAST(CASE WHEN abs(c) <= 9999999999999999 THEN c END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS matched_bonus
FROM cents
