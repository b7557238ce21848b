SELECT s.store_id, store_name, category AS product_category,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS amount
FROM sold l
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN products p ON p.product_id = l.product_id AND p.unit_price > 0
GROUP BY ALL
