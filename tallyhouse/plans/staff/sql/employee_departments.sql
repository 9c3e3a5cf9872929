SELECT emp_id, emp_name, salary, dept_id, dept_name, location FROM employees JOIN departments USING (dept_id)
