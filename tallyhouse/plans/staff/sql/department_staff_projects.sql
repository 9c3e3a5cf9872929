SELECT dept_id, dept_name, emp_id, emp_name, salary, project_id, project_name, budget
FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)
ORDER BY dept_name NULLS LAST, emp_name NULLS LAST
