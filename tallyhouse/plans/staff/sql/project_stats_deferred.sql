SELECT
    project_id, project_name, budget, dept_name,
    (SELECT count(*) FROM employees e WHERE e.dept_id = p.dept_id) AS assigned_employees
FROM projects p LEFT JOIN departments USING (dept_id)
