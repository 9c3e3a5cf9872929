SELECT
    emp_id,
    last(emp_name ORDER BY seq NULLS FIRST) FILTER ('emp_name' IN named) AS emp_name,
    last(dept_id ORDER BY seq NULLS FIRST) FILTER ('dept_id' IN named) AS dept_id,
    last(salary ORDER BY seq NULLS FIRST) FILTER ('salary' IN named) AS salary,
    max(hire_date) AS hire_date,
    CASE WHEN count(seq) = count(*) THEN 'inserted' WHEN count(*) > 1 THEN 'updated' ELSE 'unchanged' END AS change
FROM {employee_writes}
GROUP BY emp_id
