SELECT
    dept_id, dept_name, location, employee_count,
    ifnull(avg_salary, 0)::DECIMAL(10, 2) AS avg_salary,
    total_projects AS active_projects,
    total_project_budget,
    ifnull(
        round(((1000 * total_project_budget)::HUGEINT // nullif(employee_count, 0))::DECIMAL(30, 0) * 0.001, 2), 0
    )::DECIMAL(38, 2) AS budget_per_employee
FROM departments
JOIN (SELECT * EXCLUDE (dept_name) FROM {dept_statistics}) USING (dept_id)
JOIN (SELECT * EXCLUDE (dept_name) FROM {dept_summary_materialize}) USING (dept_id)
