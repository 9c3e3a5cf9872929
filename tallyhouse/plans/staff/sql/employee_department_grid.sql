SELECT emp_id, emp_name, dept_name FROM employees, (SELECT DISTINCT dept_name FROM departments)
