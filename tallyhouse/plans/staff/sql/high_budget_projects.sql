SELECT
    project_id, project_name, budget, dept_name,
    TIMESTAMP '2025-04-01' AS created_date,
    ['Standard Process', 'Management Approval Needed', 'Critical Review Required']
        [1 + (budget > 100000)::INT + (budget > 150000)::INT] AS approval_status
FROM projects LEFT JOIN departments USING (dept_id)
WHERE budget > 75000
