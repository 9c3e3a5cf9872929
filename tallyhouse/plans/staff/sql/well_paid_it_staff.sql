SELECT emp_id, full_name, department, salary FROM {named_employees} WHERE department = 'IT'
INTERSECT
SELECT emp_id, full_name, department, salary FROM {named_employees} WHERE salary > 65000
