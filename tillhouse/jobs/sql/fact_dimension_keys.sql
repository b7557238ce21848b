WITH offered AS (
    SELECT table_name, run, id, updated_at FROM seen_rows
    WHERE valid AND table_name IN ('stores', 'products', 'employees')
    UNION
    SELECT 'customers', run, customer_id, run_at FROM seen_wide WHERE customer_id IS NOT NULL
), versions AS (
    SELECT *, max(updated_at) OVER earlier AS replaces FROM offered
    WINDOW earlier AS (PARTITION BY table_name, id ORDER BY run ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
    QUALIFY replaces IS NULL OR updated_at > replaces
), named AS (
    SELECT order_item_id, order_date, unnest(['customers', 'stores', 'employees', 'products']) AS table_name,
           unnest([customer_id, store_id, employee_id, product_id]) AS id
    FROM seen_sold WHERE run = 3
), resolved AS (
    SELECT order_item_id, order_date, n.table_name, md5(n.id || '|' || max(updated_at)) AS scd_id
    FROM named n
    LEFT JOIN versions v ON v.table_name = n.table_name AND v.id = n.id AND updated_at <= order_date
    GROUP BY order_item_id, order_date, n.table_name, n.id
)
SELECT order_item_id, order_date,
       max(scd_id) FILTER (table_name = 'customers') AS customer_scd_id,
       max(scd_id) FILTER (table_name = 'stores') AS store_scd_id,
       max(scd_id) FILTER (table_name = 'employees') AS employee_scd_id,
       max(scd_id) FILTER (table_name = 'products') AS product_scd_id
FROM resolved
GROUP BY ALL
