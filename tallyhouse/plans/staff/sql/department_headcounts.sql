SELECT dept_id, dept_name, employee_count FROM {dept_statistics} ORDER BY employee_count DESC, dept_id
