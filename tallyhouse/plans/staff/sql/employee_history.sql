WITH
states AS (
    SELECT
        emp_id,
        seq,
        (list(emp_name) FILTER ('emp_name' IN named) OVER so_far)[-1] AS emp_name,
        (list(dept_id) FILTER ('dept_id' IN named) OVER so_far)[-1] AS dept_id,
        (list(salary) FILTER ('salary' IN named) OVER so_far)[-1] AS salary
    FROM {employee_writes}
    WINDOW so_far AS (PARTITION BY emp_id ORDER BY seq NULLS FIRST)
),
starts AS (
    FROM states
    QUALIFY (emp_name, dept_id, salary)
        IS DISTINCT FROM lag((emp_name, dept_id, salary)) OVER (PARTITION BY emp_id ORDER BY seq NULLS FIRST)
)
SELECT
    emp_id,
    row_number() OVER in_order AS version,
    emp_name, dept_id, salary,
    lag(salary) OVER in_order AS old_salary,
    seq AS from_seq,
    lead(seq) OVER in_order AS to_seq,
    issued_at AS changed_at
FROM starts LEFT JOIN (SELECT DISTINCT seq, issued_at FROM staged_changes) USING (seq)
WINDOW in_order AS (PARTITION BY emp_id ORDER BY seq NULLS FIRST)
