SELECT
    if(emp_id IS NULL, 'Department without employees', 'Employee without department') AS record_status,
    emp_id, emp_name, dept_dept AS dept_id, dept_name
FROM {department_full_roster}
WHERE emp_id IS NULL OR dept_dept IS NULL
