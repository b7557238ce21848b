WITH judged AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY order_item_id, visible_at) > 1 THEN 'repeat'
                WHEN visible_at < max(visible_at) OVER (PARTITION BY order_item_id) THEN 'superseded'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
                WHEN order_id IN (SELECT order_id FROM src_orders) THEN 'in_fact'
                ELSE 'no_order' END AS fate
    FROM src_order_items
)
SELECT date_trunc('month', updated_at)::DATE AS change_month, fate, count(*) AS row_count,
       sum(coalesce(quantity * unit_price::DECIMAL(21, 2), 0))::DECIMAL(31, 2) AS amount
FROM judged
GROUP BY ALL
