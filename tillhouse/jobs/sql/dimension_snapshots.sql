WITH offered AS (
    SELECT table_name, run, id, updated_at FROM seen_rows
    WHERE valid AND table_name IN ('stores', 'products', 'employees')
    UNION
    SELECT 'orders', run, order_id, run_at FROM seen_wide
    UNION
    SELECT 'customers', run, customer_id, run_at FROM seen_wide WHERE customer_id IS NOT NULL
), versions AS (
    SELECT *, max(updated_at) OVER earlier AS replaces FROM offered
    WINDOW earlier AS (PARTITION BY table_name, id ORDER BY run ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
    QUALIFY replaces IS NULL OR updated_at > replaces
)
SELECT run_at, 'dim_' || r.table_name AS table_name,
       count(id) FILTER (v.run = r.run) AS opened, count(replaces) FILTER (v.run = r.run) AS closed,
       count(id) AS row_count, count(DISTINCT id) AS open_rows
FROM table_runs r LEFT JOIN versions v ON v.table_name = r.table_name AND v.run <= r.run
WHERE r.table_name != 'order_items'
GROUP BY ALL
