SELECT
    emp_id, emp_name, salary, dept_id, dept_name, location,
    if(salary > 50000, if(salary > 60000, 'High', 'Medium'), 'Standard') AS salary_grade
FROM employees LEFT JOIN departments USING (dept_id)
