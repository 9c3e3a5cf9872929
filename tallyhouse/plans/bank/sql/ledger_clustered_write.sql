SELECT
    created_at::DATE AS day,
    count(*) AS row_count,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    sum(amount_kzt) AS total_kzt
FROM bank_transactions
GROUP BY ALL
