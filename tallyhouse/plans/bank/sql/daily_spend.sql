SELECT
    from_account_id AS account_id,
    created_at::DATE AS day,
    count(*) AS ops,
    coalesce(sum(amount_kzt), 0) AS spent_kzt
FROM bank_transactions
WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
