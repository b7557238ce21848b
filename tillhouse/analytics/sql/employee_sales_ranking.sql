WITH served AS (
    SELECT order_month, l.store_id, employee_id, role, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (order_status = 'Voided') AS voided_orders,
           sum(amount)::DECIMAL(31, 2) AS amount
    FROM sold l JOIN employees USING (employee_id)
    WHERE order_date IS NOT NULL AND l.store_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY order_month, store_id ORDER BY amount DESC))::INT AS place,
       amount::DOUBLE / (sum(amount) OVER (PARTITION BY order_month, store_id))::DOUBLE AS store_share
FROM served
