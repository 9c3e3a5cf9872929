SELECT
    seq,
    CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN spent * 1000000 + value > daily_limit * 1000000 THEN 'daily limit exceeded'
        WHEN balance * sender_rate < value THEN 'insufficient funds'
        ELSE 'ok'
    END AS outcome
FROM {resolved_requests}
