WITH
everything AS (FROM {created_objects}, {privilege_names}),
own AS (
    SELECT role_name, schema_name, object_name, privilege, 2 AS strength FROM {object_owners} NATURAL JOIN everything
    UNION ALL
    SELECT role_name, schema_name, object_name, privilege, 3 FROM {grants_current}
),
held AS (
    FROM own
    UNION ALL
    SELECT role_name, schema_name, object_name, privilege, 1 FROM {superusers}, everything
    UNION ALL
    SELECT c.role_name, schema_name, object_name, privilege, 4
    FROM {role_closure} c JOIN own ON own.role_name = c.granted_role
)
SELECT * EXCLUDE (strength), ['superuser', 'owner', 'direct', 'inherited'][min(strength)] AS source
FROM held
GROUP BY ALL
