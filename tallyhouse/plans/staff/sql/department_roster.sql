SELECT dept_id, dept_name, emp_id, emp_name FROM employees RIGHT JOIN departments USING (dept_id)
