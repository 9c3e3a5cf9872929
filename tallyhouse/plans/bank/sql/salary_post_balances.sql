WITH paid AS MATERIALIZED {process_salary_batches}
SELECT
    account_id,
    balance AS opening_balance,
    coalesce(o.total, 0) AS paid_out,
    coalesce(i.total, 0) AS received,
    balance - paid_out + received AS closing_balance
FROM accounts
LEFT JOIN (SELECT from_account_id AS account_id, sum(amount) AS total FROM paid GROUP BY 1) o USING (account_id)
LEFT JOIN (SELECT to_account_id AS account_id, sum(amount) AS total FROM paid GROUP BY 1) i USING (account_id)
