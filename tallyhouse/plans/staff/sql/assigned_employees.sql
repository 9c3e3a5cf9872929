SELECT emp_id, full_name FROM {named_employees} SEMI JOIN assignments USING (emp_id)
