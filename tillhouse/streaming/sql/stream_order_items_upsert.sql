SELECT order_item_id, order_id, product_id, quantity, unit_price,
       (quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_amount, updated_at, visible_at
FROM order_items
WHERE quantity > 0 AND unit_price > 0
