SELECT
    emp_id,
    assignment_id,
    department,
    round(
        ((1000 * sum(hours_worked) OVER own)::HUGEINT // nullif(count(hours_worked) OVER own, 0))::DECIMAL(30, 0)
        * 0.001,
        2
    )::DECIMAL(7, 2) AS avg_hours_worked,
    rank() OVER peers AS dept_salary_rank
FROM employees LEFT JOIN assignments USING (emp_id)
WINDOW own AS (PARTITION BY emp_id), peers AS (PARTITION BY department ORDER BY salary DESC NULLS FIRST)
ORDER BY department NULLS LAST, dept_salary_rank
