SELECT transaction_id, amount_kzt, s.created_at, customer_id, status AS customer_status
FROM {suspicious_activity} s
LEFT JOIN accounts ON account_id = from_account_id
LEFT JOIN bank_customers USING (customer_id)
