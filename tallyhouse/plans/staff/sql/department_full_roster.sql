SELECT emp_id, emp_name, employees.dept_id AS emp_dept, departments.dept_id AS dept_dept, dept_name
FROM employees FULL JOIN departments USING (dept_id)
