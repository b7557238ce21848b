SELECT grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category,
       grouping(order_month) = 0 AS by_month, region, category, order_month,
       count(*) AS line_count, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS amount
FROM sold l
LEFT JOIN stores USING (store_id)
LEFT JOIN products p ON p.product_id = l.product_id AND p.unit_price > 0
GROUP BY CUBE (region, category, order_month)
HAVING count(*) > 0
