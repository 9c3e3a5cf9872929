-- Amounts are put in quotes first, so that they don't pass through a double.
WITH batches AS (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(items) AND regexp_matches(items, '^\s*\[')
            THEN json_extract(regexp_replace(items, '("amount":\s*)(-?[0-9.]+)', '\1"\2"', 'g'), '$[*]')
        END AS elements
    FROM payroll_batches
),
items AS (
    SELECT * EXCLUDE (items, elements), generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS item
    FROM batches
    UNION ALL
    SELECT * EXCLUDE (items, elements), 0, NULL FROM batches WHERE elements IS NULL
)
SELECT
    * EXCLUDE (item),
    item ->> '$.iin' AS iin,
    CASE WHEN regexp_full_match(item ->> '$.amount', '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(round(try_cast(item ->> '$.amount' AS DECIMAL(38, 12)), 2) AS DECIMAL(18, 2))
    END AS amount,
    item ->> '$.description' AS description
FROM items
