WITH paired AS (
    SELECT
        dept_id, location, count(emp_id) AS heads, count(project_id) AS owned, ifnull(sum(budget), 0) AS funds
    FROM departments LEFT JOIN employees USING (dept_id) LEFT JOIN projects USING (dept_id)
    GROUP BY ALL
)
SELECT
    dept_id, dept_name, location,
    heads AS employee_count,
    ifnull(avg_salary, 0)::DECIMAL(10, 2) AS avg_salary,
    owned AS active_projects,
    funds AS total_project_budget,
    ifnull(round(((1000 * funds)::HUGEINT // nullif(heads, 0))::DECIMAL(30, 0) * 0.001, 2), 0)::DECIMAL(38, 2)
        AS budget_per_employee
FROM paired JOIN {dept_statistics} USING (dept_id)
