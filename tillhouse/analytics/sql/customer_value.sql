WITH spend AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DECIMAL(31, 2) AS amount,
           min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM customers LEFT JOIN sold USING (customer_id)
    GROUP BY ALL
)
SELECT *, (DATE '2026-03-01' - last_order_at::DATE)::INT AS recency_days,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS spend_quintile
FROM spend
