SELECT order_item_id, l.order_id, product_id, l.visible_at AS line_visible_at,
       o.order_id IS NOT NULL AS matched, o.visible_at AS order_visible_at, customer_id, store_id
FROM (SELECT DISTINCT ON (order_item_id) * FROM src_order_items ORDER BY visible_at) l
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM src_orders ORDER BY visible_at) o
    ON o.order_id = l.order_id
    AND o.visible_at BETWEEN l.visible_at - INTERVAL 1 HOUR AND l.visible_at + INTERVAL 1 HOUR
