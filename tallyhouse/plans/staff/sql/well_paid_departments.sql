SELECT dept_id, dept_name, count(*) AS employee_count, sum(salary)::DOUBLE / count(salary) AS avg_salary
FROM departments JOIN employees USING (dept_id)
GROUP BY ALL
HAVING sum(salary - 50000) > 0
ORDER BY employee_count DESC
