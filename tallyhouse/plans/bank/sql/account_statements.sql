WITH lines AS (
    SELECT *, 'debit' AS side, from_account_id AS account_id, -amount_kzt AS signed_kzt FROM bank_transactions
    UNION ALL
    SELECT *, 'credit', to_account_id, amount_kzt FROM bank_transactions
)
SELECT
    transaction_id, side, account_id, created_at,
    row_number() OVER so_far AS line_no,
    signed_kzt,
    sum(signed_kzt) OVER so_far AS running_kzt
FROM lines
WHERE status = 'completed' AND account_id IS NOT NULL AND created_at IS NOT NULL AND signed_kzt IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY created_at, transaction_id, side DESC)
