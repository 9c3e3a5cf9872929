SELECT name, if(count(DISTINCT side) = 2, 'both', any_value(side)) AS used_in
FROM (
    SELECT department AS name, 'employees' AS side FROM employees
    UNION ALL
    SELECT dept_name, 'departments' FROM departments
)
GROUP BY name
