WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stores)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'customers' AS table_name, column_name, column_type FROM (DESCRIBE src_customers)
    UNION ALL
    SELECT 'stores' AS table_name, column_name, column_type FROM (DESCRIBE src_stores)
    UNION ALL
    SELECT 'products' AS table_name, column_name, column_type FROM (DESCRIBE src_products)
    UNION ALL
    SELECT 'employees' AS table_name, column_name, column_type FROM (DESCRIBE src_employees)
    UNION ALL
    SELECT 'orders' AS table_name, column_name, column_type FROM (DESCRIBE src_orders)
    UNION ALL
    SELECT 'order_items' AS table_name, column_name, column_type FROM (DESCRIBE src_order_items)
)
SELECT table_name, column_name, count(c.table_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM declared LEFT JOIN cells c USING (table_name, column_name)
WHERE column_name != 'visible_at'
GROUP BY table_name, column_name, column_type
