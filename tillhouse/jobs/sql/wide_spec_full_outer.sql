SELECT c.customer_id, order_id, loyalty_tier, order_date, o.customer_id AS order_customer_id,
       CASE WHEN c.customer_id = o.customer_id THEN 'both'
            WHEN order_id IS NULL THEN 'customer_only'
            ELSE 'order_only' END AS side
FROM customers c FULL JOIN orders o ON c.customer_id = o.customer_id
