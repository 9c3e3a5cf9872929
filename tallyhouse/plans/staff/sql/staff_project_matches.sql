SELECT emp_id, project_id, dept_id, emp_name, dept_name, project_name
FROM employees NATURAL JOIN departments NATURAL JOIN projects
