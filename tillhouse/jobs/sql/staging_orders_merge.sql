WITH merged AS (
    SELECT * FROM seen_orders s
    WHERE (run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_orders e
        WHERE e.run < s.run
    ))
)
SELECT DISTINCT ON (order_id) * EXCLUDE (visible_at, run, run_at), run_at AS processed_at
FROM merged
ORDER BY run DESC
