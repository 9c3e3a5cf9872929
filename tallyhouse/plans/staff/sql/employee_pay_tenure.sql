SELECT
    emp_id,
    (12 * salary)::DECIMAL(14, 2) AS annual_salary,
    salary AS monthly_salary,
    round(1.2 * salary, 2)::DECIMAL(14, 2) AS annual_raise,
    year(age(DATE '2025-02-28', hire_date))::INT AS years_with_company
FROM employees
