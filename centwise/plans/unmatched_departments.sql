SELECT e.dept, count(*) AS employees FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM dept_rates r WHERE r.dept = e.dept)
GROUP BY e.dept
