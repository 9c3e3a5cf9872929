SELECT transaction_id, from_account_id, to_account_id, amount_kzt, created_at, true AS high_risk
FROM bank_transactions
WHERE amount_kzt > 5000000
