SELECT emp_id, full_name FROM {named_employees}
EXCEPT
FROM {assigned_employees}
