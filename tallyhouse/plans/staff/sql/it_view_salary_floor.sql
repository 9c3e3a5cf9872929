SELECT emp_id, emp_name, dept_id, if(salary < 52000, 52000, salary)::DECIMAL(10, 2) AS salary
FROM employees
WHERE dept_id = 101
