WITH
sums AS (
    SELECT currency, coalesce(sum(held), 0) AS balance, coalesce(sum(moved), 0) AS turnover
    FROM (
        SELECT currency, balance AS held, NULL AS moved FROM accounts
        UNION ALL
        SELECT currency, NULL, if(status = 'completed', amount, NULL) FROM bank_transactions
    )
    GROUP BY currency
),
rated AS (
    SELECT currency, if(currency = 'USD', 1, r.rate)::DECIMAL(18, 6) AS rate, balance, turnover
    FROM sums LEFT JOIN {fx_latest_rate} r ON r.from_currency = currency AND r.to_currency = 'USD'
)
SELECT *, balance * rate AS balance_base, turnover * rate AS turnover_base FROM rated
