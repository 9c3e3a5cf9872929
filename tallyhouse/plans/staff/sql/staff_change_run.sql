WITH
merged AS MATERIALIZED {employee_view_merge},
checked AS MATERIALIZED (WITH employees AS (FROM merged) FROM {it_view_checked_insert} WHERE outcome = 'accepted'),
changed AS MATERIALIZED (
    SELECT
        emp_id, m.emp_name, m.dept_id,
        round(m.salary * if(department = 'IT', 1.1, 1), 2)::DECIMAL(12, 2) AS salary,
        if(change = 'inserted', 'employee_salaries', 'stored') AS origin
    FROM merged m LEFT JOIN employees USING (emp_id)
    UNION ALL
    SELECT emp_id, emp_name, dept_id, salary, target FROM {staged_employees} SEMI JOIN checked USING (seq)
),
summary AS (WITH employees AS (FROM changed) FROM {dept_summary_materialize})
SELECT changed.*, total_employees, total_salaries FROM changed LEFT JOIN summary USING (dept_id)
