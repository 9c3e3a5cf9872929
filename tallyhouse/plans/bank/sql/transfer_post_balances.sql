WITH done AS MATERIALIZED (SELECT * FROM {decided_requests} WHERE outcome = 'completed')
SELECT
    account_id,
    currency,
    balance AS opening_balance,
    coalesce(d.cents, 0)::DECIMAL(36, 0) * 0.01 AS debits,
    coalesce(c.cents, 0)::DECIMAL(36, 0) * 0.01 AS credits,
    balance - debits + credits AS closing_balance
FROM accounts
LEFT JOIN (SELECT sender AS account_id, sum(debit) AS cents FROM done GROUP BY 1) d USING (account_id)
LEFT JOIN (SELECT receiver AS account_id, sum(credit) AS cents FROM done GROUP BY 1) c USING (account_id)
