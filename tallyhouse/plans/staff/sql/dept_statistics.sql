-- DuckDB divides decimals as doubles, so the mean is cut to thousandths in whole numbers and then rounded.
SELECT
    dept_id,
    dept_name,
    count(emp_id) AS employee_count,
    round(((1000 * sum(salary))::HUGEINT // nullif(count(salary), 0))::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(10, 2)
        AS avg_salary,
    max(salary) AS max_salary,
    min(salary) AS min_salary
FROM departments LEFT JOIN employees USING (dept_id)
GROUP BY ALL
