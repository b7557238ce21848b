WITH versions AS (
    SELECT *, json_array(customer_id, store_id, employee_id, order_date, order_status)::VARCHAR AS tracked
    FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM src_orders ORDER BY visible_at DESC)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT order_id, (row_number() OVER life)::INT AS version_no,
       customer_id, store_id, employee_id, order_date, order_status,
       updated_at AS valid_from, lead(updated_at) OVER life AS valid_to
FROM versions
WINDOW life AS (PARTITION BY order_id ORDER BY updated_at)
