WITH named (table_name, column_name, hot_id) AS (
    SELECT 'order_items', 'product_id', product_id FROM src_order_items
    UNION ALL
    SELECT 'orders', 'customer_id', customer_id FROM src_orders
    UNION ALL
    SELECT 'orders', 'store_id', store_id FROM src_orders
    UNION ALL
    SELECT 'orders', 'employee_id', employee_id FROM src_orders
), counted AS (
    SELECT *, count(*) AS estimated_rows FROM named GROUP BY ALL
)
SELECT *, (sum(estimated_rows) OVER (PARTITION BY column_name))::BIGINT AS table_rows
FROM counted
QUALIFY hot_id IS NOT NULL AND estimated_rows * 100 >= table_rows
