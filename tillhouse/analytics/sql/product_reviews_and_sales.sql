WITH sales AS (
    SELECT product_id, product_name, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0)::DECIMAL(31, 2) AS amount,
           sum(if(order_status = 'Refunded', quantity, 0))::BIGINT AS refunded_units
    FROM products LEFT JOIN sold USING (product_id)
    GROUP BY ALL
)
SELECT s.*, count(rating) AS review_count, count(*) FILTER (rating <= 2) AS low_reviews, avg(rating) AS mean_rating
FROM sales s LEFT JOIN distinct_reviews r ON r.product_id = s.product_id AND rating BETWEEN 1 AND 5
GROUP BY ALL
