WITH
inserts AS MATERIALIZED (FROM {staged_rows} WHERE op = 'insert'),
customers AS MATERIALIZED (SELECT *, 'customers_ecom' AS target FROM {judged_customers}),
products AS MATERIALIZED (
    SELECT
        seq, target,
        value['product_id']::BIGINT AS id,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN id || value['name'] || value['price'] || value['stock_quantity'] IS NULL THEN 'not_null'
            WHEN value['price']::DECIMAL(18, 2) < 0 OR value['stock_quantity']::INT < 0 THEN 'check'
        END AS fault
    FROM inserts WHERE target = 'products_ecom'
),
shop_orders AS MATERIALIZED (
    SELECT
        seq, target,
        value['order_id']::BIGINT AS id,
        value['customer_id']::BIGINT AS customer_id,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN id || value['order_date'] || value['total_amount'] || value['status'] IS NULL THEN 'not_null'
            WHEN value['total_amount']::DECIMAL(18, 2) < 0 THEN 'check'
            WHEN value['status'] NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'check'
            WHEN customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT c.id FROM customers c WHERE outcome = 'accepted') THEN 'foreign_key'
        END AS fault
    FROM inserts WHERE target = 'orders_ecom'
),
details AS (
    SELECT
        seq, target,
        value['order_detail_id']::BIGINT AS id,
        value['order_id']::BIGINT AS order_id,
        value['product_id']::BIGINT AS product_id,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN id || value['quantity'] || value['unit_price'] IS NULL THEN 'not_null'
            WHEN value['quantity']::INT < 1 OR value['unit_price']::DECIMAL(18, 2) < 0 THEN 'check'
            WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT o.id FROM shop_orders o WHERE o.fault IS NULL)
                THEN 'foreign_key'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT p.id FROM products p WHERE p.fault IS NULL)
                THEN 'foreign_key'
        END AS fault
    FROM inserts WHERE target = 'order_details'
)
SELECT
    *,
    coalesce(fault, if(seq = min(seq) OVER (PARTITION BY target, id, fault), 'accepted', 'primary_key')) AS outcome
FROM (FROM products UNION ALL BY NAME FROM shop_orders UNION ALL BY NAME FROM details)
UNION ALL BY NAME
FROM customers
