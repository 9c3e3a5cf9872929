SELECT schema_name, object_name, arg_max(role_name, seq) AS role_name
FROM access_log SEMI JOIN {created_objects} USING (schema_name, object_name)
WHERE action IN ('create_object', 'alter_owner')
GROUP BY ALL
