WITH moved AS (
    SELECT account_id, sum(change) AS change
    FROM (
        SELECT unnest([from_account_id, to_account_id]) AS account_id, unnest([-debit, credit]) AS change
        FROM {closed_entries}
        WHERE status = 'completed'
    )
    GROUP BY account_id
)
SELECT a.* REPLACE (balance + coalesce(change, 0) AS balance) FROM accounts a LEFT JOIN moved USING (account_id)
