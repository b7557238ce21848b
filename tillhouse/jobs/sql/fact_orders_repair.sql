WITH stored AS (
    SELECT * EXCLUDE (run, run_at) FROM seen_sold WHERE run = 2
), wanted AS (
    SELECT * EXCLUDE (run, run_at) FROM seen_sold WHERE run = 3
)
SELECT order_item_id,
       CASE WHEN o.amount IS NULL THEN 'insert' WHEN n.amount IS NULL THEN 'delete' ELSE 'update' END AS action,
       if(action = 'delete', o.order_id, n.order_id) AS order_id,
       if(action = 'delete', o.order_date, n.order_date) AS order_date,
       if(action = 'delete', o.order_status, n.order_status) AS order_status,
       (coalesce(n.amount, 0) - coalesce(o.amount, 0))::DECIMAL(22, 2) AS amount_change
FROM (FROM stored EXCEPT FROM wanted) o FULL JOIN (FROM wanted EXCEPT FROM stored) n USING (order_item_id)
