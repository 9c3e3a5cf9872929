SELECT created_at::DATE AS day, type, count(*) AS ops, count(is_new) AS new_ops, sum(amount_kzt) AS total_kzt
FROM (FROM bank_transactions UNION ALL BY NAME SELECT *, true AS is_new FROM {closed_entries})
WHERE status = 'completed'
GROUP BY ALL
