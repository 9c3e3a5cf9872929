SELECT
    *,
    (SELECT count(DISTINCT emp_id) FROM assignments a WHERE a.project_id = p.project_id) AS num_employees_assigned
FROM {project_hours} p
WHERE total_hours > 150
