-- Whole numbers keep the arithmetic exact: money in cents, rates in millionths, and so values in 1e-8 KZT.
WITH rates AS (SELECT currency, (rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS rate FROM {kzt_rates} WHERE rate > 0)
SELECT
    r.*,
    r.requested_at::DATE AS day,
    s.account_id AS sender,
    t.account_id AS receiver,
    (r.amount::DECIMAL(38, 2) * 100)::HUGEINT * rr.rate AS value,
    sr.rate AS sender_rate,
    tr.rate AS receiver_rate,
    (2 * value + sr.rate) // (2 * sr.rate) AS debit,
    (2 * value + tr.rate) // (2 * tr.rate) AS credit,
    (value + 500000) // 1000000 AS value_cents,
    (s.balance::DECIMAL(38, 2) * 100)::HUGEINT AS balance,
    (c.daily_limit_kzt::DECIMAL(38, 2) * 100)::HUGEINT AS daily_limit,
    (coalesce(d.spent_kzt, 0) * 100)::HUGEINT AS spent,
    CASE
        WHEN r.amount IS NULL OR r.amount <= 0 THEN 'amount must be positive'
        WHEN s.account_id IS NULL THEN 'unknown sender'
        WHEN c.status <> 'active' THEN 'customer inactive'
        WHEN t.account_id IS NULL THEN 'unknown receiver'
        WHEN t.is_active IS NOT TRUE THEN 'receiver inactive'
        WHEN rr.rate + sr.rate + tr.rate IS NULL THEN 'no rate'
    END AS refusal
FROM (SELECT DISTINCT * FROM transfer_requests) r
LEFT JOIN accounts s ON s.account_number = r.from_account
LEFT JOIN accounts t ON t.account_number = r.to_account
LEFT JOIN bank_customers c ON c.customer_id = s.customer_id
LEFT JOIN rates rr ON rr.currency = r.currency
LEFT JOIN rates sr ON sr.currency = s.currency
LEFT JOIN rates tr ON tr.currency = t.currency
LEFT JOIN {daily_spend} d ON d.account_id = s.account_id AND d.day = r.requested_at::DATE
