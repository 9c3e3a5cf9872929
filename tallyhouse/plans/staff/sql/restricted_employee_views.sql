SELECT 'top_performers' AS view_name, emp_id, emp_name, dept_id, salary FROM employees WHERE salary > 55000
UNION ALL
SELECT 'temp_view', emp_id, emp_name, NULL, salary FROM employees WHERE salary < 50000
UNION ALL
SELECT 'hr_employee_view', emp_id, emp_name, dept_id, salary FROM employees WHERE dept_id = 102
UNION ALL
SELECT 'finance_employee_view', emp_id, emp_name, NULL, salary FROM employees
