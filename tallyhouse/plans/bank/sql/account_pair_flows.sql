SELECT
    from_account_id,
    to_account_id,
    count(*) AS ops,
    sum(amount_kzt) AS total_kzt,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM bank_transactions
WHERE status = 'completed' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL
GROUP BY ALL
