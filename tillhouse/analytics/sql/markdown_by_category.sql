SELECT order_month, category, count(*) AS line_count,
       count(*) FILTER (l.unit_price < p.unit_price) AS marked_down_lines,
       sum(quantity * p.unit_price::DECIMAL(21, 2))::DECIMAL(31, 2) AS list_amount,
       sum(l.amount)::DECIMAL(31, 2) AS amount, sum(l.amount)::DOUBLE / list_amount::DOUBLE AS realised_share
FROM sold l
JOIN product_history p ON p.product_id = l.product_id
    AND p.valid_from <= order_date AND order_date < coalesce(p.valid_to, 'infinity')
WHERE p.unit_price > 0
GROUP BY order_month, category
