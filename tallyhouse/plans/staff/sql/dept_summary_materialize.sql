SELECT dept_id, dept_name, staff.*, owned.*
FROM
    departments d,
    LATERAL (
        SELECT count(*) AS total_employees, ifnull(sum(salary), 0) AS total_salaries
        FROM employees WHERE dept_id = d.dept_id
    ) staff,
    LATERAL (
        SELECT count(*) AS total_projects, ifnull(sum(budget), 0) AS total_project_budget
        FROM projects WHERE dept_id = d.dept_id
    ) owned
