WITH staff AS {employee_departments}
SELECT a.emp_id AS emp_id1, b.emp_id AS emp_id2, a.emp_name AS employee1, b.emp_name AS employee2, a.dept_name
FROM staff a JOIN staff b USING (dept_id)
WHERE a.emp_id < b.emp_id
