-- A department exists if its last event isn't a delete, with the name from the insert that began that run.
WITH
events AS (
    SELECT dept_id, dept_name, NULL AS seq, 'insert' AS op FROM departments
    UNION ALL
    SELECT value['dept_id']::BIGINT, value['dept_name'], seq, op FROM {staged_rows}
    WHERE target = 'departments' AND op IN ('insert', 'delete') AND value['dept_id'] IS NOT NULL
),
effective AS (FROM events QUALIFY op IS DISTINCT FROM lag(op) OVER (PARTITION BY dept_id ORDER BY seq NULLS FIRST)),
changed_departments AS MATERIALIZED (
    FROM effective QUALIFY row_number() OVER (PARTITION BY dept_id ORDER BY seq DESC NULLS LAST) = 1 AND op = 'insert'
),
changed_employees AS MATERIALIZED {employee_view_merge}
FROM (
    WITH departments AS (FROM changed_departments), employees AS (FROM changed_employees)
    FROM {dept_summary_materialize}
)
