SELECT
    (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions) + row_number() OVER (ORDER BY seq)
        AS transaction_id,
    seq,
    sender AS from_account_id,
    receiver AS to_account_id,
    amount,
    currency,
    rate AS exchange_rate,
    amount_kzt,
    'transfer' AS type,
    'completed' AS status,
    requested_at AS created_at,
    requested_at AS completed_at,
    description
FROM {decided_requests} JOIN {kzt_rates} USING (currency)
WHERE outcome = 'completed'
