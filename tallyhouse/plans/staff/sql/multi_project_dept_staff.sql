SELECT emp_id, emp_name, dept_name
FROM {employee_departments} e
WHERE (SELECT count(*) FROM projects p WHERE p.dept_id = e.dept_id) >= 2
