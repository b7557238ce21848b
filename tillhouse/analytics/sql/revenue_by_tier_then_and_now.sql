SELECT t.loyalty_tier AS tier_then, n.loyalty_tier AS tier_now, count(DISTINCT l.customer_id) AS customers,
       count(DISTINCT order_id) AS orders, sum(amount)::DECIMAL(31, 2) AS amount
FROM sold l
LEFT JOIN customer_history t ON t.customer_id = l.customer_id
    AND t.valid_from <= order_date AND order_date < coalesce(t.valid_to, 'infinity')
LEFT JOIN customer_history n ON n.customer_id = l.customer_id AND n.valid_to IS NULL
GROUP BY ALL
