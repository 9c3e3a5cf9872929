-- In the inner statement, the names of the stored tables and queues stand for the first day's books and the new calls.
WITH
opening AS MATERIALIZED {closed_accounts},
opening_ledger AS MATERIALIZED (
    SELECT from_account_id, created_at, amount_kzt, status
    FROM (FROM bank_transactions UNION ALL BY NAME FROM {closed_entries} WHERE status = 'completed')
),
new_requests AS MATERIALIZED (FROM next_day_requests ANTI JOIN transfer_requests USING (seq)),
new_batches AS MATERIALIZED (FROM next_day_batches ANTI JOIN payroll_batches USING (seq))
FROM (
    WITH
    accounts AS (FROM opening),
    bank_transactions AS (FROM opening_ledger),
    transfer_requests AS (FROM new_requests),
    payroll_batches AS (FROM new_batches),
    ledger AS (FROM opening_ledger UNION ALL BY NAME SELECT *, true AS is_new FROM {closed_entries})
    SELECT
        account_id,
        opening.balance AS opening_balance,
        closing.balance AS closing_balance,
        count(*) FILTER (status = 'completed') AS sent_ops,
        count(is_new) FILTER (status = 'completed') AS new_ops,
        count(is_new) FILTER (status <> 'completed') AS refused_ops
    FROM opening JOIN {closed_accounts} closing USING (account_id) LEFT JOIN ledger ON from_account_id = account_id
    GROUP BY ALL
)
