WITH best_paid AS (FROM {named_employees} QUALIFY salary = max(salary) OVER (PARTITION BY department))
SELECT
    department,
    emp_id,
    full_name AS highest_paid_employee,
    num_employees,
    avg_salary,
    if(avg_salary > 50000, avg_salary, 50000) AS greatest_avg,
    if(avg_salary < 50000, avg_salary, 50000) AS least_avg
FROM {department_pay} LEFT JOIN best_paid USING (department)
