SELECT emp_id, full_name, salary FROM {named_employees} WHERE salary > 65000
UNION
SELECT emp_id, full_name, salary FROM {named_employees} WHERE hire_date > '2020-01-01'
