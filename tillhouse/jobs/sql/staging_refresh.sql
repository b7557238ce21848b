WITH merged AS (
    SELECT * FROM seen_rows s
    WHERE valid AND (run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_rows e
        WHERE valid AND e.table_name = s.table_name AND e.run < s.run
    ))
), staged AS (
    SELECT DISTINCT ON (r.run, r.table_name, id)
           r.run_at, r.table_name, id, m.updated_at, m.run = r.run AS just_merged,
           quantity * unit_price::DECIMAL(21, 2) AS amount
    FROM table_runs r
    LEFT JOIN merged m ON m.table_name = r.table_name AND m.run <= r.run
    LEFT JOIN (SELECT *, 'order_items' AS table_name FROM seen_order_items) l
        ON l.table_name = m.table_name AND l.run = m.run AND l.order_item_id = m.id
    ORDER BY m.run DESC
)
SELECT run_at, table_name, count(id) FILTER (just_merged) AS merged, count(id) AS row_count,
       max(updated_at) AS high_water, sum(amount)::DECIMAL(31, 2) AS amount
FROM staged
GROUP BY ALL
