WITH merged AS (
    SELECT * FROM seen_products s
    WHERE unit_price > 0 AND (run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_products e
        WHERE unit_price > 0 AND e.run < s.run
    ))
)
SELECT DISTINCT ON (product_id) * EXCLUDE (visible_at, run, run_at), run_at AS processed_at
FROM merged
ORDER BY run DESC
