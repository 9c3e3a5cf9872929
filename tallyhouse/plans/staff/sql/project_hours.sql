SELECT
    project_id,
    project_name,
    (SELECT ifnull(sum(hours_worked), 0) FROM assignments a WHERE a.project_id = p.project_id) AS total_hours
FROM projects p
