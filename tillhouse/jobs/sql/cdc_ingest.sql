-- A cursor only moves forward, so it is the greatest stamp that any earlier run saw.
WITH taken AS (
    SELECT * FROM seen_rows s
    WHERE updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_rows e
        WHERE e.table_name = s.table_name AND e.run < s.run
    )
), counted AS (
    SELECT r.run_at, r.table_name,
           max(updated_at) FILTER (t.run < r.run) AS cursor_before,
           max(updated_at) AS cursor_after,
           count(DISTINCT id) - count(DISTINCT id) FILTER (t.run < r.run) AS inserted,
           count(id) FILTER (t.run = r.run) AS batch_rows,
           count(DISTINCT id) AS bronze_rows
    FROM table_runs r LEFT JOIN taken t ON t.table_name = r.table_name AND t.run <= r.run
    GROUP BY ALL
)
SELECT run_at, table_name, cursor_before, cursor_after, inserted, batch_rows - inserted AS updated, bronze_rows
FROM counted
