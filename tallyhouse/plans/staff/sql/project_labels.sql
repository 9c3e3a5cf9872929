SELECT
    project_id,
    if(budget >= 100000, if(budget > 150000, 'Large', 'Medium'), 'Small') AS budget_category,
    concat('Project: ', project_name, ' - Budget: $', budget, ' - Status: ', status) AS project_label
FROM projects
