-- Each employee's stored or inserted row, and the updates that reach it.
WITH
changes AS MATERIALIZED (
    FROM {staged_employees} WHERE target = 'employee_salaries' AND readable AND emp_id IS NOT NULL
),
born AS (
    SELECT emp_id, emp_name, dept_id, salary, hire_date, NULL AS seq FROM employees
    UNION ALL
    SELECT emp_id, emp_name, dept_id, salary, NULL, seq FROM changes ANTI JOIN employees USING (emp_id)
    WHERE op = 'insert'
    QUALIFY seq = min(seq) OVER (PARTITION BY emp_id)
)
SELECT *, ['emp_name', 'dept_id', 'salary'] AS named FROM born
UNION ALL BY NAME
SELECT c.* FROM changes c JOIN born b USING (emp_id) WHERE op = 'update' AND (b.seq IS NULL OR c.seq > b.seq)
