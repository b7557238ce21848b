-- Relations that the SQL definitions share. Each may use those above it.

runs AS (
    SELECT * FROM (VALUES (1, TIMESTAMP '2026-01-01 03:00:00'),
                          (2, TIMESTAMP '2026-02-01 03:00:00'),
                          (3, TIMESTAMP '2026-03-01 03:00:00')) AS schedule (run, run_at)
)

-- The current rows: each id's version that became visible last.

customers AS (
    SELECT DISTINCT ON (customer_id) * FROM src_customers ORDER BY visible_at DESC
)

stores AS (
    SELECT DISTINCT ON (store_id) * FROM src_stores ORDER BY visible_at DESC
)

products AS (
    SELECT DISTINCT ON (product_id) * FROM src_products ORDER BY visible_at DESC
)

employees AS (
    SELECT DISTINCT ON (employee_id) * FROM src_employees ORDER BY visible_at DESC
)

orders AS (
    SELECT DISTINCT ON (order_id) * FROM src_orders ORDER BY visible_at DESC
)

order_items AS (
    SELECT DISTINCT ON (order_item_id) * FROM src_order_items ORDER BY visible_at DESC
)

-- The rows that each run sees.

seen_customers AS (
    SELECT DISTINCT ON (run, customer_id) * FROM src_customers JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

seen_stores AS (
    SELECT DISTINCT ON (run, store_id) * FROM src_stores JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

seen_products AS (
    SELECT DISTINCT ON (run, product_id) * FROM src_products JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

seen_employees AS (
    SELECT DISTINCT ON (run, employee_id) * FROM src_employees JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

seen_orders AS (
    SELECT DISTINCT ON (run, order_id) * FROM src_orders JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

seen_order_items AS (
    SELECT DISTINCT ON (run, order_item_id) * FROM src_order_items JOIN runs ON visible_at <= run_at
    ORDER BY visible_at DESC
)

-- The same for all tables at once, with whether staging accepts a row and with its values as one text.

seen_rows AS (
    SELECT 'customers' AS table_name, run, run_at, customer_id AS id, updated_at, true AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_customers
    UNION ALL
    SELECT 'stores' AS table_name, run, run_at, store_id AS id, updated_at, true AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_stores
    UNION ALL
    SELECT 'products' AS table_name, run, run_at, product_id AS id, updated_at, unit_price > 0 AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_products
    UNION ALL
    SELECT 'employees' AS table_name, run, run_at, employee_id AS id, updated_at, true AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_employees
    UNION ALL
    SELECT 'orders' AS table_name, run, run_at, order_id AS id, updated_at, true AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_orders
    UNION ALL
    SELECT 'order_items' AS table_name, run, run_at, order_item_id AS id, updated_at,
           quantity > 0 AND unit_price > 0 AS valid,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (run, run_at, visible_at))))::VARCHAR AS content
    FROM seen_order_items
)

table_runs AS (
    SELECT unnest(['customers', 'stores', 'products', 'employees', 'orders', 'order_items']) AS table_name, *
    FROM runs
)

sold AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price,
           quantity * unit_price::DECIMAL(21, 2) AS amount,
           order_date, date_trunc('month', order_date)::DATE AS order_month, order_status,
           customer_id, store_id, employee_id
    FROM order_items JOIN orders USING (order_id)
    WHERE quantity > 0 AND unit_price > 0
)

seen_sold AS (
    SELECT run, run_at, order_item_id, order_id, product_id, quantity, unit_price,
           quantity * unit_price::DECIMAL(21, 2) AS amount,
           order_date, order_status, customer_id, store_id, employee_id
    FROM seen_order_items JOIN seen_orders USING (run, run_at, order_id)
    WHERE quantity > 0 AND unit_price > 0
)

-- Sold lines whose foreign keys are null unless they resolve.

seen_wide AS (
    SELECT l.* REPLACE (c.customer_id AS customer_id, s.store_id AS store_id,
                        e.employee_id AS employee_id, p.product_id AS product_id),
           c.first_name, c.last_name
    FROM seen_sold l
    LEFT JOIN seen_customers c ON c.run = l.run AND c.customer_id = l.customer_id
    LEFT JOIN seen_stores s ON s.run = l.run AND s.store_id = l.store_id
    LEFT JOIN seen_employees e ON e.run = l.run AND e.employee_id = l.employee_id
    LEFT JOIN seen_products p ON p.run = l.run AND p.product_id = l.product_id AND p.unit_price > 0
)

-- Histories with one version for each id and change stamp.

customer_history AS (
    SELECT *, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT ON (customer_id, updated_at) * FROM src_customers ORDER BY visible_at DESC)
)

product_history AS (
    SELECT *, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT ON (product_id, updated_at) * FROM src_products ORDER BY visible_at DESC)
)

employee_history AS (
    SELECT *, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) AS valid_to
    FROM (SELECT DISTINCT ON (employee_id, updated_at) * FROM src_employees ORDER BY visible_at DESC)
)

distinct_reviews AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM reviews
)

basket_items AS (
    SELECT DISTINCT order_id, product_id FROM sold WHERE product_id IS NOT NULL
)
