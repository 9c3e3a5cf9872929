WITH payees AS (
    SELECT iin, min(account_id) AS payee
    FROM bank_customers JOIN accounts USING (customer_id)
    WHERE currency = 'KZT'
    GROUP BY iin
)
SELECT
    i.*,
    a.account_id AS company,
    payee,
    CASE
        WHEN position = 0 THEN 'bad_batch'
        WHEN a.currency IS DISTINCT FROM 'KZT' THEN 'bad_company'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN payee IS NULL THEN 'employee_not_found'
        ELSE 'paid'
    END AS outcome
FROM {unpacked_batches} i
LEFT JOIN accounts a ON a.account_number = i.company_account
LEFT JOIN payees USING (iin)
