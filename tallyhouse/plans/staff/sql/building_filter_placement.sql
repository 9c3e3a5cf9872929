WITH in_building AS (FROM departments WHERE location = 'Building A')
SELECT 'on' AS variant, emp_id, emp_name, dept_name, salary FROM employees LEFT JOIN in_building USING (dept_id)
UNION ALL
SELECT 'where', emp_id, emp_name, dept_name, salary FROM employees JOIN in_building USING (dept_id)
