WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'employees', 'store_id', store_id FROM employees ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'orders', 'customer_id', customer_id FROM orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'orders', 'store_id', store_id FROM orders ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'orders', 'employee_id', employee_id FROM orders ANTI JOIN employees USING (employee_id)
    UNION ALL
    SELECT 'order_items', 'order_id', order_id FROM order_items ANTI JOIN orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'reviews', 'product_id', product_id FROM reviews ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'reviews', 'customer_id', customer_id FROM reviews ANTI JOIN customers USING (customer_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
