WITH wide AS (
    SELECT order_item_id, order_id, c.customer_id, p.product_id
    FROM sold l
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN products p ON p.product_id = l.product_id AND p.unit_price > 0
), results (column_name, check_name, rows_checked, failures) AS (
    SELECT 'order_id', 'not_null', count(*), count(*) - count(order_id)
    FROM wide
    UNION ALL
    SELECT 'customer_id', 'not_null', count(*), count(*) - count(customer_id)
    FROM wide
    UNION ALL
    SELECT 'order_item_id', 'not_null', count(*), count(*) - count(order_item_id)
    FROM wide
    UNION ALL
    SELECT 'product_id', 'not_null', count(*), count(*) - count(product_id)
    FROM wide
    UNION ALL
    SELECT 'order_item_id', 'unique', count(*),
           (SELECT count(order_item_id) FROM (SELECT order_item_id FROM wide GROUP BY ALL HAVING count(*) > 1))
    FROM wide
)
SELECT *, failures = 0 AS passed FROM results
