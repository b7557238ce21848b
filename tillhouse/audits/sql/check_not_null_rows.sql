WITH gaps (table_name, column_name, row_id, updated_at) AS (
    SELECT 'customers', 'email', customer_id, updated_at FROM customers WHERE email IS NULL
    UNION ALL
    SELECT 'orders', 'customer_id', order_id, updated_at FROM orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'order_items', 'order_id', order_item_id, updated_at FROM order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_items', 'product_id', order_item_id, updated_at FROM order_items WHERE product_id IS NULL
)
FROM gaps
