SELECT order_id, order_date, order_status,
       c.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       s.store_id, store_name, e.employee_id,
       order_item_id, quantity, l.unit_price, amount::DECIMAL(21, 2) AS line_amount,
       p.product_id, product_name, category AS product_category
FROM sold l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN employees e ON e.employee_id = l.employee_id
LEFT JOIN products p ON p.product_id = l.product_id AND p.unit_price > 0
