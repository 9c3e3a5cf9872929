WITH RECURSIVE
placed (emp_id, top_id, depth) AS (
    SELECT e.emp_id, e.emp_id, 0 FROM employees e ANTI JOIN employees m ON m.emp_id = e.manager_id
    UNION ALL
    SELECT e.emp_id, top_id, depth + 1 FROM placed p JOIN employees e ON e.manager_id = p.emp_id
),
above (emp_id, boss) AS (
    SELECT emp_id, manager_id FROM employees
    UNION
    SELECT a.emp_id, e.manager_id FROM above a JOIN employees e ON e.emp_id = a.boss
)
SELECT
    emp_id,
    top_id,
    depth,
    (SELECT count(*) FROM above a WHERE a.boss = e.emp_id AND a.emp_id <> a.boss) AS subordinates
FROM employees e LEFT JOIN placed USING (emp_id)
