WITH fact AS (
    SELECT *, amount AS line_amount FROM seen_wide WHERE run = 2
), wide AS (
    FROM seen_wide WHERE run = 3
), results (column_name, check_name, rows_checked, failures) AS (
    SELECT 'order_item_id', 'unique', count(*),
           (SELECT count(order_item_id) FROM (SELECT order_item_id FROM fact GROUP BY ALL HAVING count(*) > 1))
    FROM fact
    UNION ALL
    SELECT 'order_item_id', 'not_null', count(*), count(*) - count(order_item_id)
    FROM fact
    UNION ALL
    SELECT 'order_id', 'not_null', count(*), count(*) - count(order_id)
    FROM fact
    UNION ALL
    SELECT 'quantity', 'accepted_range', count(*), count(*) FILTER (quantity <= 0)
    FROM fact
    UNION ALL
    SELECT 'line_amount', 'accepted_range', count(*), count(*) FILTER (line_amount <= 0)
    FROM fact
    UNION ALL
    SELECT 'customer_id', 'relationships', count(*),
           (SELECT count(customer_id) FROM fact ANTI JOIN wide USING (customer_id))
    FROM fact
)
SELECT *, failures = 0 AS passed FROM results
