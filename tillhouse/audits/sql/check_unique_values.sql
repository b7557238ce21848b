SELECT 'customers' AS table_name, 'email' AS column_name, email AS repeated_value, count(*) AS occurrences
FROM customers GROUP BY email HAVING count(email) > 1
UNION ALL
SELECT 'reviews', 'review_id', review_id::VARCHAR, count(*)
FROM reviews GROUP BY review_id HAVING count(review_id) > 1
