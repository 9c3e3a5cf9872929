FROM (
    SELECT
        account_id,
        customer_id,
        (
            SELECT max(created_at)
            FROM (SELECT *, unnest([from_account_id, to_account_id]) AS party FROM bank_transactions)
            WHERE party = account_id AND status = 'completed' AND created_at <= TIMESTAMP '2025-04-01'
        ) AS last_activity_at,
        balance_kzt
    FROM {valued_accounts}
    WHERE is_active
)
WHERE last_activity_at IS NULL OR last_activity_at < TIMESTAMP '2025-04-01' - INTERVAL 30 DAY
