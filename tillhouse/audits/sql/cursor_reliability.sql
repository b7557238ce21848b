WITH captured (table_name, id, updated_at, visible_at) AS (
    SELECT DISTINCT 'customers', customer_id, updated_at, visible_at FROM src_customers
    UNION ALL
    SELECT DISTINCT 'stores', store_id, updated_at, visible_at FROM src_stores
    UNION ALL
    SELECT DISTINCT 'products', product_id, updated_at, visible_at FROM src_products
    UNION ALL
    SELECT DISTINCT 'employees', employee_id, updated_at, visible_at FROM src_employees
    UNION ALL
    SELECT DISTINCT 'orders', order_id, updated_at, visible_at FROM src_orders
    UNION ALL
    SELECT DISTINCT 'order_items', order_item_id, updated_at, visible_at FROM src_order_items
), compared AS (
    SELECT *, (epoch_us(visible_at) - epoch_us(updated_at)) / 1e6 AS seconds,
           lag(updated_at) OVER (PARTITION BY table_name, id ORDER BY visible_at) AS previous
    FROM captured
)
SELECT table_name, date_trunc('month', visible_at)::DATE AS visible_month, count(*) AS versions,
       count(*) FILTER (updated_at = previous) AS not_advanced,
       count(*) FILTER (updated_at < previous) AS moved_back,
       count(*) FILTER (seconds > 3600) AS over_1h,
       count(*) FILTER (seconds > 24 * 3600) AS over_24h,
       count(*) FILTER (seconds > 72 * 3600) AS over_72h,
       floor(max(seconds))::BIGINT AS max_lag_seconds
FROM compared
GROUP BY ALL
