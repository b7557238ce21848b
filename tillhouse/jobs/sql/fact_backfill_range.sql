WITH dated AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM seen_sold
), fact AS (
    SELECT DISTINCT ON (order_item_id) * FROM dated
    WHERE run = if(order_month = DATE '2025-12-01', 3, 1)
    ORDER BY run DESC
)
SELECT order_month, count(*) AS line_count, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
       sum(amount)::DECIMAL(31, 2) AS amount, count(*) FILTER (run = 3) AS reloaded_lines
FROM fact
GROUP BY ALL
