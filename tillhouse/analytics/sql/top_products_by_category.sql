WITH totals AS (
    SELECT order_month, category, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS amount
    FROM sold JOIN products p USING (product_id)
    WHERE p.unit_price > 0 AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY amount DESC, product_id))::INT AS place,
       product_id, product_name, units, amount
FROM totals
QUALIFY place <= 10
