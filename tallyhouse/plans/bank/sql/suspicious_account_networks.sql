WITH RECURSIVE
links AS (
    SELECT DISTINCT unnest([from_account_id, to_account_id]) AS a, unnest([to_account_id, from_account_id]) AS b
    FROM {suspicious_activity}
    WHERE from_account_id IS NOT NULL AND to_account_id IS NOT NULL
),
reached (origin, account_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = account_id WHERE b > origin
)
SELECT account_id, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached
GROUP BY account_id
