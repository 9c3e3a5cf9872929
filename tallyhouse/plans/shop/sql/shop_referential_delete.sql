WITH
loaded AS MATERIALIZED (FROM {judged_shop_rows} WHERE outcome = 'accepted'),
doomed AS MATERIALIZED (
    SELECT target, coalesce(value['order_id'], value['product_id'])::BIGINT AS id
    FROM {staged_rows} WHERE op = 'delete' AND target IN ('orders_ecom', 'products_ecom')
    UNION
    SELECT target, value['customer_id']::BIGINT FROM {staged_rows} WHERE op = 'delete' AND target = 'customers_ecom'
),
marked AS MATERIALIZED (
    SELECT
        *,
        EXISTS (FROM doomed d WHERE d.target = l.target AND d.id = l.id) AS named,
        EXISTS (FROM doomed d WHERE d.target = 'orders_ecom' AND d.id = l.order_id) AS order_gone,
        EXISTS (FROM doomed d WHERE d.target = 'customers_ecom' AND d.id = l.customer_id) AS customer_gone
    FROM loaded l
)
SELECT
    target AS table_name,
    id AS row_key,
    CASE
        WHEN target = 'products_ecom' AND id IN (SELECT product_id FROM marked WHERE NOT order_gone) THEN 'refused'
        WHEN named THEN 'deleted'
        WHEN order_gone THEN 'cascaded'
        ELSE 'set_null'
    END AS effect
FROM marked
WHERE named OR order_gone OR customer_gone
