WITH counts AS (
    SELECT
        'bank_customers' AS table_name,
        count(*) - count(COLUMNS(['customer_id', 'iin', 'full_name'])) AS "not_null \0",
        count(*) FILTER (length(rtrim(iin)) > 12) AS "too_long iin",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(*) FILTER (same_iin > 1) AS "unique unique_iin"
    FROM (
        SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS same_id,
            count(iin) OVER (PARTITION BY iin) AS same_iin
        FROM bank_customers
    )
    UNION ALL BY NAME
    SELECT
        'accounts' AS table_name,
        count(*) - count(COLUMNS(['account_id', 'customer_id', 'account_number', 'currency'])) AS "not_null \0",
        count(*) FILTER (length(rtrim(currency)) > 3) AS "too_long currency",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(*) FILTER (same_number > 1) AS "unique unique_account_number",
        count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
            AS "foreign_key customer_id"
    FROM (
        SELECT *, count(account_id) OVER (PARTITION BY account_id) AS same_id,
            count(account_number) OVER (PARTITION BY account_number) AS same_number
        FROM accounts
    )
    UNION ALL BY NAME
    SELECT
        'exchange_rates' AS table_name,
        count(*) - count(COLUMNS(['rate_id', 'from_currency', 'to_currency', 'rate'])) AS "not_null \0",
        count(length(rtrim(COLUMNS(['from_currency', 'to_currency']))) > 3 OR NULL) AS "too_long \0",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key"
    FROM (SELECT *, count(rate_id) OVER (PARTITION BY rate_id) AS same_id FROM exchange_rates)
    UNION ALL BY NAME
    SELECT
        'bank_transactions' AS table_name,
        count(*) - count(COLUMNS(['transaction_id', 'amount', 'currency'])) AS "not_null \0",
        count(*) FILTER (length(rtrim(currency)) > 3) AS "too_long currency",
        count(*) FILTER (same_id > 1) AS "primary_key primary_key",
        count(from_account_id) FILTER (from_account_id NOT IN (SELECT account_id FROM accounts))
            AS "foreign_key from_account_id",
        count(to_account_id) FILTER (to_account_id NOT IN (SELECT account_id FROM accounts))
            AS "foreign_key to_account_id"
    FROM (SELECT *, count(transaction_id) OVER (PARTITION BY transaction_id) AS same_id FROM bank_transactions)
)
SELECT table_name, split_part(name, ' ', 1) AS kind, split_part(name, ' ', 2) AS rule, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE table_name) INTO NAME name VALUE violations)
