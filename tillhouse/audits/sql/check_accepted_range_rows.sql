WITH breaches (table_name, column_name, row_id, bad_value) AS (
    SELECT 'products', 'unit_price', product_id, unit_price::DECIMAL(12, 2) FROM products WHERE unit_price <= 0
    UNION ALL
    SELECT 'order_items', 'quantity', order_item_id, quantity FROM order_items WHERE quantity <= 0
    UNION ALL
    SELECT 'order_items', 'unit_price', order_item_id, unit_price FROM order_items WHERE unit_price <= 0
    UNION ALL
    SELECT 'reviews', 'rating', review_id, rating FROM reviews WHERE rating NOT BETWEEN 1 AND 5
)
FROM breaches
