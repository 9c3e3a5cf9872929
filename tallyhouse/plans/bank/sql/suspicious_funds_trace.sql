WITH RECURSIVE
payments AS (
    FROM bank_transactions
    WHERE status = 'completed' AND to_account_id IS NOT NULL AND created_at IS NOT NULL AND amount_kzt >= 1000000
),
chains (account_id, moment, is_first) AS (
    SELECT to_account_id, created_at, true FROM payments WHERE amount_kzt > 5000000
    UNION
    SELECT to_account_id, created_at, false
    FROM chains JOIN payments ON from_account_id = account_id AND created_at > moment
)
SELECT account_id, min(moment) AS reached_at, bool_or(is_first) AS direct FROM chains GROUP BY ALL
