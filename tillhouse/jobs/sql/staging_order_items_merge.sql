WITH merged AS (
    SELECT * FROM seen_order_items s
    WHERE quantity > 0 AND unit_price > 0 AND (run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_order_items e
        WHERE quantity > 0 AND unit_price > 0 AND e.run < s.run
    ))
)
SELECT DISTINCT ON (order_item_id)
       order_item_id, order_id, product_id, quantity, unit_price,
       (quantity * unit_price::DECIMAL(21, 2))::DECIMAL(21, 2) AS line_amount, updated_at, run_at AS processed_at
FROM merged
ORDER BY run DESC
