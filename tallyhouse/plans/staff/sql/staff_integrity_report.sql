WITH counts AS (
    SELECT
        'departments' AS table_name,
        count(*) FILTER (dept_id IS NULL) AS "not_null dept_id",
        count(length(rtrim(COLUMNS(['dept_name', 'location']))) > 50 OR NULL) AS "too_long \0",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key"
    FROM (SELECT *, count(dept_id) OVER (PARTITION BY dept_id) AS same_id FROM departments)
    UNION ALL BY NAME
    SELECT
        'employees' AS table_name,
        count(*) FILTER (emp_id IS NULL) AS "not_null emp_id",
        count(*) FILTER (salary <= 0) AS "check positive_salary",
        count(length(rtrim(COLUMNS(['emp_name', 'first_name', 'last_name', 'department']))) > 50 OR NULL)
            AS "too_long \0",
        count(*) FILTER (length(rtrim(email)) > 100) AS "too_long email",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(dept_id) FILTER (dept_id NOT IN (SELECT dept_id FROM departments)) AS "foreign_key dept_id",
        count(manager_id) FILTER (manager_id NOT IN (SELECT emp_id FROM employees)) AS "foreign_key manager_id"
    FROM (SELECT *, count(emp_id) OVER (PARTITION BY emp_id) AS same_id FROM employees)
    UNION ALL BY NAME
    SELECT
        'projects' AS table_name,
        count(*) FILTER (project_id IS NULL) AS "not_null project_id",
        count(*) FILTER (end_date < start_date) AS "check ends_after_start",
        count(*) FILTER (length(rtrim(project_name)) > 100) AS "too_long project_name",
        count(*) FILTER (length(rtrim(status)) > 20) AS "too_long status",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(dept_id) FILTER (dept_id NOT IN (SELECT dept_id FROM departments)) AS "foreign_key dept_id"
    FROM (SELECT *, count(project_id) OVER (PARTITION BY project_id) AS same_id FROM projects)
    UNION ALL BY NAME
    SELECT
        'assignments' AS table_name,
        count(*) FILTER (assignment_id IS NULL) AS "not_null assignment_id",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(emp_id) FILTER (emp_id NOT IN (SELECT emp_id FROM employees)) AS "foreign_key emp_id",
        count(project_id) FILTER (project_id NOT IN (SELECT project_id FROM projects)) AS "foreign_key project_id"
    FROM (SELECT *, count(assignment_id) OVER (PARTITION BY assignment_id) AS same_id FROM assignments)
)
SELECT table_name, split_part(name, ' ', 1) AS kind, split_part(name, ' ', 2) AS rule, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME name VALUE violations)
