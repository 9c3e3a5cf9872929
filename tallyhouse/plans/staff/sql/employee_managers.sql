WITH bosses AS (
    SELECT e.*, (SELECT emp_name FROM employees WHERE emp_id = e.manager_id) AS manager FROM employees e
)
SELECT
    emp_id,
    emp_name AS employee,
    manager,
    (SELECT manager FROM bosses WHERE emp_id = b.manager_id) AS top_manager
FROM bosses b
