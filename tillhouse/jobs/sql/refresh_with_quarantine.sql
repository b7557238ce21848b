WITH good_orders AS (
    SELECT order_id FROM orders JOIN customers USING (customer_id) WHERE email IS NOT NULL
), good_products AS (
    SELECT product_id FROM products WHERE unit_price > 0
), judged_lines AS (
    SELECT order_item_id,
           CASE WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
                WHEN o.order_id IS NULL THEN 'no_order'
                WHEN p.product_id IS NULL THEN 'no_product' END AS reason
    FROM order_items l
    LEFT JOIN good_orders o ON o.order_id = l.order_id
    LEFT JOIN good_products p ON p.product_id = l.product_id
)
SELECT 'customers' AS table_name, customer_id AS row_id, 'null_email' AS reason FROM customers WHERE email IS NULL
UNION ALL
SELECT 'products', product_id, 'bad_price' FROM products ANTI JOIN good_products USING (product_id)
UNION ALL
SELECT 'employees', employee_id, 'no_store' FROM employees ANTI JOIN stores USING (store_id)
WHERE store_id IS NOT NULL
UNION ALL
SELECT 'orders', order_id, 'no_customer' FROM orders ANTI JOIN good_orders USING (order_id)
UNION ALL
SELECT 'order_items', order_item_id, reason FROM judged_lines WHERE reason IS NOT NULL
