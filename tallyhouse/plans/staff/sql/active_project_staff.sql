SELECT DISTINCT emp_id, full_name
FROM {named_employees} JOIN assignments USING (emp_id) JOIN projects USING (project_id)
WHERE status = 'Active'
