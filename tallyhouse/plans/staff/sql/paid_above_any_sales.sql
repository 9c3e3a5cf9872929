SELECT emp_id, full_name, salary
FROM {named_employees} e
SEMI JOIN employees s ON s.department = 'Sales' AND e.salary > s.salary
