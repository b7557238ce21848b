WITH priced AS (
    SELECT order_id, quantity, l.unit_price::DECIMAL(21, 2) AS charged,
           IF(l.unit_price > 0 AND p.unit_price > 0, p.unit_price, l.unit_price)::DECIMAL(21, 2) AS listed,
           quantity > 0 AND l.unit_price > 0 AS counts
    FROM order_items l LEFT JOIN products p USING (product_id)
    WHERE order_id IN (SELECT order_id FROM orders)
)
SELECT order_id,
       (sum(quantity * charged) FILTER (counts))::DECIMAL(31, 2) AS saved_amount,
       (sum(quantity * listed) FILTER (counts))::DECIMAL(31, 2) AS sandbox_amount,
       saved_amount AS production_amount,
       count(*) FILTER (listed != charged) AS repriced_lines
FROM priced
GROUP BY order_id
HAVING bool_or(counts)
