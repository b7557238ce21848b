WITH versions AS (
    SELECT * FROM seen_products s
    WHERE unit_price > 0 AND updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_products e
        WHERE unit_price > 0 AND e.product_id = s.product_id AND e.run < s.run
    )
)
SELECT product_id, product_name, category, sub_category, brand, unit_price, is_active,
       md5(product_id || '|' || updated_at) AS scd_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_id ORDER BY run) AS valid_to
FROM versions
