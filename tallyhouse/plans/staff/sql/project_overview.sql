SELECT
    project_id, project_name, budget, dept_id, dept_name, location,
    (SELECT count(*) FROM employees e WHERE e.dept_id = d.dept_id) AS team_size
FROM projects LEFT JOIN departments d USING (dept_id)
