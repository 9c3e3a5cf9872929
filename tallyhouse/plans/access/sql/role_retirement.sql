WITH
members AS MATERIALIZED (FROM {direct_memberships} WHERE role_name <> granted_role),
leavers AS (
    SELECT role_name FROM access_log WHERE action = 'grant_role' AND granted_role <> role_name
    EXCEPT SELECT role_name FROM members
    EXCEPT FROM {superusers}
    EXCEPT SELECT 'postgres'
)
SELECT
    role_name,
    coalesce(o.n, 0) AS objects_reassigned,
    coalesce(g.n, 0) AS grants_dropped,
    coalesce(m.n, 0) AS members_removed
FROM leavers
LEFT JOIN (SELECT role_name, count(*) AS n FROM {object_owners} GROUP BY 1) o USING (role_name)
LEFT JOIN (SELECT role_name, count(*) AS n FROM {grants_current} GROUP BY 1) g USING (role_name)
LEFT JOIN (SELECT granted_role AS role_name, count(*) AS n FROM members GROUP BY 1) m USING (role_name)
