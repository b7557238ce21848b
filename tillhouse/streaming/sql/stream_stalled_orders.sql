WITH statuses AS (
    SELECT *,
           translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status
    FROM src_orders
), opened AS (
    SELECT order_id, min(visible_at) AS opened_at, opened_at + INTERVAL 48 HOURS AS deadline
    FROM statuses WHERE status = 'placed'
    GROUP BY order_id
)
SELECT order_id, opened_at, deadline, last(order_status ORDER BY visible_at) AS status_at_deadline
FROM opened JOIN statuses USING (order_id)
WHERE visible_at <= deadline AND deadline < (SELECT max(visible_at) FROM src_orders)
GROUP BY order_id, opened_at, deadline
HAVING count(*) FILTER (status IN ('fulfilled', 'voided', 'refunded')) = 0
