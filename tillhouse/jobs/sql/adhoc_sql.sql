SELECT region, loyalty_tier, count(DISTINCT c.customer_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS amount
FROM sold l LEFT JOIN stores USING (store_id) LEFT JOIN customers c ON c.customer_id = l.customer_id
GROUP BY ALL
