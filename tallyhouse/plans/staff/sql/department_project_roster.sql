SELECT departments.dept_id, dept_name, project_id, project_name, budget
FROM departments FULL JOIN projects USING (dept_id)
