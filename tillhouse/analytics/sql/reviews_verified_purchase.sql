SELECT review_id, r.product_id, r.customer_id, review_date,
       count(l.order_id) > 0 AS verified, count(DISTINCT l.order_id) AS purchases,
       last(l.order_id ORDER BY order_date, l.order_id) AS order_id,
       (review_date - max(order_date)::DATE)::INT AS days_after
FROM reviews r
LEFT JOIN sold l
    ON l.product_id = r.product_id AND l.customer_id = r.customer_id AND order_date::DATE <= review_date
GROUP BY review_id, r.product_id, r.customer_id, review_date
