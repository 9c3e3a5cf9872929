SELECT
    row_number() OVER (ORDER BY amount_kzt DESC, transaction_id)::INT AS place,
    transaction_id, amount_kzt, from_account_id, to_account_id
FROM bank_transactions
WHERE amount_kzt IS NOT NULL
QUALIFY place <= 100
