SELECT account_id, paid_out, received, closing_balance
FROM {salary_post_balances}
WHERE account_id IN (SELECT unnest([from_account_id, to_account_id]) FROM {process_salary_batches})
