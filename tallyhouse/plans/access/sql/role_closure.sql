-- A breadth-first search from every role: `frontier` holds the roles first reached at that depth.
WITH RECURSIVE
direct AS MATERIALIZED {direct_memberships},
search (role_name, depth, frontier, seen) AS (
    SELECT DISTINCT role_name, 0, [role_name], [role_name] FROM direct
    UNION ALL
    SELECT s.role_name, depth + 1, list(DISTINCT granted_role), seen || list(DISTINCT granted_role)
    FROM (SELECT *, unnest(frontier) AS via FROM search) s JOIN direct d ON d.role_name = via
    WHERE NOT list_contains(seen, granted_role)
    GROUP BY s.role_name, depth, seen
)
SELECT role_name, unnest(frontier) AS granted_role, depth FROM search WHERE depth > 0
