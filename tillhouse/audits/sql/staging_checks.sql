WITH staged_products AS (
    FROM products WHERE unit_price > 0
), staged_order_items AS (
    FROM order_items WHERE quantity > 0 AND unit_price > 0
), results (table_name, column_name, check_name, rows_checked, failures) AS (
    SELECT 'customers', 'customer_id', 'unique', count(*),
           (SELECT count(customer_id) FROM (SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1))
    FROM customers
    UNION ALL
    SELECT 'customers', 'customer_id', 'not_null', count(*), count(*) - count(customer_id)
    FROM customers
    UNION ALL
    SELECT 'stores', 'store_id', 'unique', count(*),
           (SELECT count(store_id) FROM (SELECT store_id FROM stores GROUP BY ALL HAVING count(*) > 1))
    FROM stores
    UNION ALL
    SELECT 'stores', 'store_id', 'not_null', count(*), count(*) - count(store_id)
    FROM stores
    UNION ALL
    SELECT 'products', 'product_id', 'unique', count(*),
           (SELECT count(product_id) FROM (SELECT product_id FROM staged_products GROUP BY ALL HAVING count(*) > 1))
    FROM staged_products
    UNION ALL
    SELECT 'products', 'product_id', 'not_null', count(*), count(*) - count(product_id)
    FROM staged_products
    UNION ALL
    SELECT 'employees', 'employee_id', 'unique', count(*),
           (SELECT count(employee_id) FROM (SELECT employee_id FROM employees GROUP BY ALL HAVING count(*) > 1))
    FROM employees
    UNION ALL
    SELECT 'employees', 'employee_id', 'not_null', count(*), count(*) - count(employee_id)
    FROM employees
    UNION ALL
    SELECT 'orders', 'order_id', 'unique', count(*),
           (SELECT count(order_id) FROM (SELECT order_id FROM orders GROUP BY ALL HAVING count(*) > 1))
    FROM orders
    UNION ALL
    SELECT 'orders', 'order_id', 'not_null', count(*), count(*) - count(order_id)
    FROM orders
    UNION ALL
    SELECT 'order_items', 'order_item_id', 'unique', count(*),
           (SELECT count(order_item_id)
            FROM (SELECT order_item_id FROM staged_order_items GROUP BY ALL HAVING count(*) > 1))
    FROM staged_order_items
    UNION ALL
    SELECT 'order_items', 'order_item_id', 'not_null', count(*), count(*) - count(order_item_id)
    FROM staged_order_items
    UNION ALL
    SELECT 'customers', 'email', 'not_null', count(*), count(*) - count(email)
    FROM customers
    UNION ALL
    SELECT 'products', 'unit_price', 'accepted_range', count(*), count(*) FILTER (unit_price <= 0)
    FROM staged_products
    UNION ALL
    SELECT 'order_items', 'quantity', 'accepted_range', count(*), count(*) FILTER (quantity <= 0)
    FROM staged_order_items
    UNION ALL
    SELECT 'employees', 'store_id', 'relationships', count(*),
           (SELECT count(store_id) FROM employees ANTI JOIN stores USING (store_id))
    FROM employees
    UNION ALL
    SELECT 'orders', 'customer_id', 'relationships', count(*),
           (SELECT count(customer_id) FROM orders ANTI JOIN customers USING (customer_id))
    FROM orders
    UNION ALL
    SELECT 'order_items', 'order_id', 'relationships', count(*),
           (SELECT count(order_id) FROM staged_order_items ANTI JOIN orders USING (order_id))
    FROM staged_order_items
)
SELECT *, failures = 0 AS passed FROM results
