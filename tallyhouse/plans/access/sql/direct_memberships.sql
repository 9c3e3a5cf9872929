SELECT role_name, granted_role, max(seq) AS granted_seq
FROM access_log
WHERE action IN ('grant_role', 'revoke_role') AND granted_role IS NOT NULL
GROUP BY ALL
HAVING arg_max(action, seq) = 'grant_role'
