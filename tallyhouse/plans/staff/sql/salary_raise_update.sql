SELECT
    emp_id,
    e.salary AS old_salary,
    round(e.salary * if(department = 'IT', 1.1, 1), 2)::DECIMAL(12, 2) AS salary,
    department IS NOT DISTINCT FROM 'IT' AS matched
FROM employees e
