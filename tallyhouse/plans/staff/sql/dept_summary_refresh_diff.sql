SELECT
    dept_id,
    CASE WHEN o.dept_id IS NULL THEN 'added' WHEN n.dept_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.total_employees AS old_employees,
    n.total_employees AS new_employees,
    o.total_salaries AS old_salaries,
    n.total_salaries AS new_salaries
FROM {dept_summary_materialize} o FULL JOIN {dept_summary_refresh} n USING (dept_id)
WHERE o IS DISTINCT FROM n
