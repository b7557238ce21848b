WITH cells AS (
    FROM (SELECT DISTINCT * FROM src_customers)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (first_name, last_name, email, phone, loyalty_tier))
)
SELECT customer_id, visible_at, column_name, lag(new_value) OVER life AS old_value, new_value, updated_at
FROM cells
WINDOW life AS (PARTITION BY customer_id, column_name ORDER BY visible_at)
QUALIFY row_number() OVER life > 1 AND old_value IS DISTINCT FROM new_value
