SELECT 'employees' AS table_name, 'dept_id' AS column_name, emp_id AS row_key, dept_id AS missing_key
FROM employees WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
UNION ALL
SELECT 'employees', 'manager_id', emp_id, manager_id
FROM employees WHERE manager_id NOT IN (SELECT emp_id FROM employees)
UNION ALL
SELECT 'projects', 'dept_id', project_id, dept_id
FROM projects WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments)
