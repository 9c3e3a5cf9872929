SELECT schema_name, object_name, min(seq) AS created_seq
FROM access_log
WHERE action = 'create_object' AND schema_name IS NOT NULL AND object_name IS NOT NULL
GROUP BY ALL
