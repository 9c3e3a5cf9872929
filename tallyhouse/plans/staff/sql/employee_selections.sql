WITH flagged AS (
    SELECT
        emp_id,
        full_name,
        hire_date > '2020-01-01' AS recent_hire,
        salary >= 60000 AND salary <= 70000 AS mid_salary,
        left(last_name, 1) IN ('S', 'J') AS name_s_or_j,
        department = 'IT' AND manager_id IS NOT NULL AS managed_it
    FROM {named_employees}
)
SELECT selection, emp_id, full_name
FROM (UNPIVOT flagged ON recent_hire, mid_salary, name_s_or_j, managed_it INTO NAME selection VALUE selected)
WHERE selected
