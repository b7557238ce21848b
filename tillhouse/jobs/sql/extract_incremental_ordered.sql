SELECT * EXCLUDE (visible_at), row_number() OVER (ORDER BY updated_at, order_item_id) AS batch_position
FROM order_items
WHERE updated_at > TIMESTAMP '2026-01-01 03:00:00'
