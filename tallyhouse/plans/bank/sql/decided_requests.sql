-- Each step of the recursion decides every sender's next request; `sent` lists the completed ones so far.
WITH RECURSIVE
resolved AS MATERIALIZED {resolved_requests},
queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sender ORDER BY seq) AS turn FROM resolved WHERE refusal IS NULL
),
steps (sender, turn, seq, verdict, debited, sent) AS (
    SELECT DISTINCT sender, 0::BIGINT, NULL::BIGINT, '', 0::HUGEINT, []::STRUCT(day DATE, cents HUGEINT)[]
    FROM queue
    UNION ALL
    SELECT
        sender,
        turn,
        seq,
        verdict,
        debited + if(verdict = 'completed', debit, 0),
        if(verdict = 'completed', list_append(sent, struct_pack(day := day, cents := value_cents)), sent)
    FROM (
        SELECT
            q.*,
            p.debited,
            p.sent,
            coalesce(list_sum([x.cents FOR x IN p.sent IF x.day = q.day]), 0) AS sent_today,
            CASE
                WHEN (q.spent + sent_today) * 1000000 + q.value > q.daily_limit * 1000000
                    THEN 'daily limit exceeded'
                WHEN (q.balance - p.debited) * q.sender_rate < q.value THEN 'insufficient funds'
                WHEN q.value_cents >= 1000000000000000000 THEN 'numeric field overflow'
                ELSE 'completed'
            END AS verdict
        FROM steps p JOIN queue q ON q.sender = p.sender AND q.turn = p.turn + 1
    )
)
SELECT
    resolved.*,
    coalesce(refusal, verdict) AS outcome,
    (if(outcome = 'completed', value_cents, NULL)::DECIMAL(36, 0) * 0.01)::DECIMAL(18, 2) AS amount_kzt
FROM resolved LEFT JOIN steps USING (seq)
