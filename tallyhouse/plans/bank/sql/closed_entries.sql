-- The paid salaries and all transfers of a close. Inside `transfers`, the names of the stored tables stand for their
-- state after the payroll.
WITH
salaries AS MATERIALIZED (
    SELECT
        company AS from_account_id, payee AS to_account_id, amount AS debit, amount AS credit,
        submitted_at AS created_at, amount AS amount_kzt, 'salary' AS type, 'completed' AS status
    FROM {decided_items}
    WHERE outcome = 'paid'
),
paid_accounts AS MATERIALIZED (
    SELECT a.* REPLACE (closing_balance AS balance) FROM accounts a JOIN {salary_post_balances} USING (account_id)
),
paid_ledger AS MATERIALIZED (FROM bank_transactions UNION ALL BY NAME FROM salaries),
transfers AS (
    WITH accounts AS (FROM paid_accounts), bank_transactions AS (FROM paid_ledger)
    SELECT
        sender, receiver, debit::DECIMAL(36, 0) * 0.01, credit::DECIMAL(36, 0) * 0.01,
        requested_at, amount_kzt, 'transfer', outcome
    FROM {decided_requests}
)
FROM salaries UNION ALL FROM transfers
