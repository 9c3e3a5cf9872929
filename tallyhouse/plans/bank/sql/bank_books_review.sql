WITH
closed AS MATERIALIZED {closed_accounts},
holdings AS (
    WITH accounts AS (FROM closed)
    SELECT customer_id, sum(balance_kzt) AS total_kzt FROM {valued_accounts} GROUP BY customer_id
),
ledger AS (
    FROM bank_transactions UNION ALL BY NAME SELECT *, true AS is_new FROM {closed_entries} WHERE status = 'completed'
)
SELECT
    customer_id,
    total_kzt,
    count(*) FILTER (status = 'completed') AS sent_ops,
    coalesce(sum(amount_kzt) FILTER (status = 'completed'), 0) AS sent_kzt,
    count(*) FILTER (amount_kzt > 5000000) AS suspicious_ops,
    count(is_new) FILTER (amount_kzt > 5000000) AS new_suspicious_ops
FROM holdings JOIN closed USING (customer_id) LEFT JOIN ledger ON from_account_id = account_id
GROUP BY ALL
