SELECT role_name FROM access_log
WHERE action IN ('create_role', 'alter_role') AND is_superuser IS NOT NULL
GROUP BY role_name
HAVING arg_max(is_superuser, seq)
