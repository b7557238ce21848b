SELECT product_id, product_name, category, unit_price
FROM products p
WHERE unit_price > 0
  AND EXISTS (FROM order_items l WHERE l.product_id = p.product_id AND quantity > 0 AND l.unit_price > 0)
  AND NOT EXISTS (FROM reviews r WHERE r.product_id = p.product_id AND review_date >= DATE '2026-01-01')
