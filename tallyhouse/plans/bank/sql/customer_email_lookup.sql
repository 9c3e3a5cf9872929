-- DuckDB lower-cases letter by letter; Unicode's default turns a dotted capital I into two code points.
SELECT
    lower(replace(email, 'İ', 'i' || chr(775))) AS email_key,
    count(DISTINCT customer_id) AS customers,
    min(customer_id) AS first_customer_id,
    count(*) FILTER (is_active) AS active_accounts
FROM bank_customers LEFT JOIN accounts USING (customer_id)
WHERE email IS NOT NULL
GROUP BY ALL
