SELECT
    seq, op, target, readable, named,
    value['emp_id']::BIGINT AS emp_id,
    value['emp_name'] AS emp_name,
    value['dept_id']::BIGINT AS dept_id,
    value['salary']::DECIMAL(10, 2) AS salary
FROM {staged_rows}
WHERE target IN ('employee_salaries', 'it_employees')
