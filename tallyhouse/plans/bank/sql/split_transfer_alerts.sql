WITH candidates AS (FROM bank_transactions WHERE type = 'transfer' AND amount_kzt BETWEEN 1000000 AND 5000000)
SELECT c.transaction_id, c.from_account_id, c.created_at, count(*) AS window_ops, sum(w.amount_kzt) AS window_kzt
FROM candidates c
JOIN candidates w
    ON w.from_account_id = c.from_account_id
    AND w.created_at <= c.created_at
    AND w.created_at > c.created_at - INTERVAL 24 HOUR
GROUP BY ALL
HAVING window_kzt > 5000000
