SELECT iin, outcome AS action, count(*) AS entries, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM {decided_items}
WHERE iin IS NOT NULL
GROUP BY ALL
