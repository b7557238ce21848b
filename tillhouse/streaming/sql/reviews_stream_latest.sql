SELECT DISTINCT ON (review_id) *, count(*) OVER (PARTITION BY review_id) AS deliveries
FROM reviews
WHERE review_id IS NOT NULL
ORDER BY landed_at DESC, review_date DESC NULLS LAST, rating DESC NULLS LAST, product_id DESC NULLS LAST,
         customer_id DESC NULLS LAST, review_text DESC NULLS LAST
