WITH loads (table_name, newest) AS (
    SELECT 'customers', max(updated_at) FROM customers
    UNION ALL
    SELECT 'stores', max(updated_at) FROM stores
    UNION ALL
    SELECT 'products', max(updated_at) FROM products
    UNION ALL
    SELECT 'employees', max(updated_at) FROM employees
    UNION ALL
    SELECT 'orders', max(updated_at) FROM orders
    UNION ALL
    SELECT 'order_items', max(updated_at) FROM order_items
    UNION ALL
    SELECT 'reviews', max(landed_at) FROM reviews
), checks AS (
    SELECT TIMESTAMP '2026-03-01 03:00:00' + to_days(unnest([0, 1, 2, 3])) AS checked_at, * FROM loads
)
SELECT *, floor((epoch_us(checked_at) - epoch_us(newest)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN newest >= checked_at - INTERVAL 24 HOURS THEN 'pass'
            WHEN newest >= checked_at - INTERVAL 48 HOURS THEN 'warn'
            ELSE 'error' END AS status
FROM checks
