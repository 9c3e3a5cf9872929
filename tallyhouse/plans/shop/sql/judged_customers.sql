-- Rows that share their key or email with another are taken one at a time; `held` lists the accepted ones.
WITH RECURSIVE
inserts AS MATERIALIZED (
    SELECT
        seq,
        value['customer_id']::BIGINT AS id,
        value['email'] AS email,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN id || email || value['name'] || value['registration_date'] IS NULL THEN 'not_null'
        END AS fault
    FROM {staged_rows}
    WHERE target = 'customers_ecom' AND op = 'insert'
),
valid AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY id) + count(*) OVER (PARTITION BY email) > 2 AS contested
    FROM inserts
    WHERE fault IS NULL
),
queue AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY seq) AS turn FROM valid WHERE contested),
steps (turn, seq, won, held) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::TEXT[]
    UNION ALL
    SELECT turn, seq, won, if(won, held || wanted, held)
    FROM (
        SELECT q.turn, q.seq, held, ['id ' || id, 'email ' || email] AS wanted, NOT list_has_any(held, wanted) AS won
        FROM steps s JOIN queue q ON q.turn = s.turn + 1
    )
),
accepted AS MATERIALIZED (FROM valid WHERE NOT contested OR seq IN (SELECT seq FROM steps WHERE won))
SELECT
    seq,
    id,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN seq IN (SELECT seq FROM accepted) THEN 'accepted'
        WHEN EXISTS (FROM accepted a WHERE a.id = i.id AND a.seq < i.seq) THEN 'primary_key'
        ELSE 'unique'
    END AS outcome
FROM inserts i
