WITH merged AS (
    SELECT * FROM seen_wide s
    WHERE run = 1 OR order_date >= (
        SELECT coalesce(max(order_date), '1900-01-01') FROM seen_wide e
        WHERE e.run < s.run
    )
)
SELECT DISTINCT ON (order_item_id)
       order_item_id, order_id, order_date, order_status, customer_id, store_id, employee_id, product_id,
       quantity, unit_price, amount::DECIMAL(21, 2) AS line_amount, amount::DECIMAL(21, 2) AS total_amount,
       run_at AS processed_at
FROM merged
ORDER BY run DESC
