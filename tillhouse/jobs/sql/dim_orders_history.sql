WITH versions AS (
    SELECT DISTINCT order_id, order_date, order_status, customer_id, store_id, employee_id, run_at
    FROM seen_wide
    WHERE order_id IS NOT NULL
)
SELECT * EXCLUDE (run_at), md5(order_id || '|' || run_at) AS scd_id, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY order_id ORDER BY run_at) AS valid_to
FROM versions
