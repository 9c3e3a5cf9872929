-- The audit trail without `log_id` and the JSON text, whose numbering and spelling are free.
SELECT
    'transactions' AS table_name,
    seq,
    0 AS position,
    if(outcome = 'completed', 'transfer_completed', 'transfer_failed') AS action,
    CASE WHEN outcome = 'completed' THEN
        (SELECT coalesce(max(transaction_id), 0) FROM bank_transactions)
        + row_number() OVER (PARTITION BY outcome ORDER BY seq)
    END AS record_id,
    if(outcome = 'completed', amount, NULL) AS logged_amount,
    nullif(outcome, 'completed') AS logged_err,
    changed_by,
    ip AS ip_address,
    requested_at AS changed_at
FROM {decided_requests}
UNION ALL
SELECT 'salary', seq, position, outcome, NULL, amount, NULL, changed_by, ip, submitted_at FROM {decided_items}
