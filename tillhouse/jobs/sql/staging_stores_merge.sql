WITH merged AS (
    SELECT * FROM seen_stores s
    WHERE (run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_stores e
        WHERE e.run < s.run
    ))
)
SELECT DISTINCT ON (store_id) * EXCLUDE (visible_at, run, run_at), run_at AS processed_at
FROM merged
ORDER BY run DESC
