SELECT * EXCLUDE (updated_at, visible_at) FROM product_history
