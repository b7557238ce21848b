WITH days AS (
    SELECT store_id, order_date::DATE AS order_day, order_month, count(DISTINCT order_id) AS orders,
           sum(amount)::DECIMAL(31, 2) AS amount
    FROM sold
    GROUP BY ALL
)
SELECT d.store_id, d.order_day, d.orders, d.amount,
       (sum(e.amount) FILTER (d.order_day - e.order_day < 7))::DECIMAL(31, 2) AS amount_7d,
       (sum(e.amount) FILTER (d.order_month = e.order_month))::DECIMAL(31, 2) AS amount_month_to_date,
       sum(if(d.order_day - e.order_day = 7, e.amount, 0))::DECIMAL(31, 2) AS amount_week_before
FROM days d JOIN days e ON e.store_id = d.store_id AND e.order_day <= d.order_day
GROUP BY ALL
