SELECT order_item_id, order_id, order_month, s.store_name, h.store_name AS home_store_name,
       s.store_id != h.store_id AS served_away, p.unit_price AS list_price,
       (quantity * (p.unit_price::DECIMAL(21, 2) - l.unit_price))::DECIMAL(22, 2) AS markdown
FROM sold l
LEFT JOIN employees e ON e.employee_id = l.employee_id
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN stores h ON h.store_id = e.store_id
LEFT JOIN products p ON p.product_id = l.product_id AND p.unit_price > 0 AND p.is_active
