WITH counts AS (
    SELECT 'bank_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bank_customers
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM accounts
    UNION ALL BY NAME
    SELECT 'exchange_rates' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM exchange_rates
    UNION ALL BY NAME
    SELECT 'bank_transactions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bank_transactions
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
