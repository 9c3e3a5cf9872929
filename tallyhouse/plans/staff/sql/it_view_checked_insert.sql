WITH inserts AS MATERIALIZED (FROM {staged_employees} WHERE target = 'it_employees' AND op = 'insert')
SELECT
    seq, emp_id, dept_id,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN emp_id IS NULL THEN 'not_null'
        WHEN emp_id IN (SELECT emp_id FROM employees) THEN 'primary_key'
        WHEN EXISTS (FROM inserts e WHERE e.emp_id = i.emp_id AND e.seq < i.seq AND e.dept_id = 101)
            THEN 'primary_key'
        WHEN dept_id IS DISTINCT FROM 101 THEN 'check_option'
        ELSE 'accepted'
    END AS outcome
FROM inserts i
