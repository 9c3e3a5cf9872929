SELECT
    customer_id,
    day,
    daily_limit_kzt,
    sum(sent) AS spent_kzt,
    count(*) AS accounts_used,
    bool_and(sent <= daily_limit_kzt) AS spread
FROM (
    SELECT from_account_id AS account_id, created_at::DATE AS day, sum(amount_kzt) AS sent
    FROM bank_transactions
    GROUP BY ALL
)
JOIN accounts USING (account_id)
JOIN bank_customers USING (customer_id)
WHERE day IS NOT NULL AND sent IS NOT NULL
GROUP BY customer_id, day, daily_limit_kzt
HAVING spent_kzt > daily_limit_kzt
