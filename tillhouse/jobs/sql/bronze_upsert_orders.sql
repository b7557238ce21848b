WITH taken AS (
    SELECT * FROM seen_orders s
    WHERE updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_orders e
        WHERE e.run < s.run
    )
)
SELECT DISTINCT ON (order_id) * EXCLUDE (visible_at, run, run_at) FROM taken ORDER BY run DESC
