WITH said AS (SELECT *, upper(unnest(privileges)) AS name FROM access_log WHERE action IN ('grant', 'revoke'))
SELECT role_name, o.schema_name, o.object_name, privilege, max(seq) AS granted_seq
FROM said s
JOIN {privilege_names} ON name IN (privilege, 'ALL')
JOIN {created_objects} o ON o.schema_name = s.schema_name AND s.object_name IN (o.object_name, '*')
WHERE created_seq < seq
GROUP BY ALL
HAVING arg_max(action, seq) = 'grant'
