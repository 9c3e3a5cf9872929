SELECT
    transaction_id,
    rate_id,
    rate,
    round(amount::DECIMAL(20, 2) * rate, 2)::DECIMAL(38, 2) AS value_kzt,
    (amount_kzt - value_kzt)::DECIMAL(38, 2) AS difference_kzt
FROM bank_transactions t
LEFT JOIN (SELECT *, coalesce(valid_to, 'infinity') AS ends FROM exchange_rates WHERE to_currency = 'KZT') q
    ON q.from_currency = t.currency AND q.valid_from <= t.created_at AND q.ends > t.created_at
WHERE t.currency <> 'KZT'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY valid_from DESC, rate_id DESC) = 1
