SELECT account_number, full_name, iin, currency, balance, balance_kzt, sum(balance_kzt) OVER owner AS total_kzt
FROM {valued_accounts} JOIN bank_customers USING (customer_id)
WINDOW owner AS (PARTITION BY customer_id)
