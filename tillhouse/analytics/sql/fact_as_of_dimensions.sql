SELECT order_item_id, order_date,
       l.product_id, p.valid_from AS product_valid_from, category, p.unit_price AS list_price,
       l.customer_id, c.valid_from AS customer_valid_from, loyalty_tier, amount::DECIMAL(21, 2) AS amount
FROM sold l
LEFT JOIN product_history p ON p.product_id = l.product_id
    AND p.valid_from <= order_date AND order_date < coalesce(p.valid_to, 'infinity')
LEFT JOIN customer_history c ON c.customer_id = l.customer_id
    AND c.valid_from <= order_date AND order_date < coalesce(c.valid_to, 'infinity')
