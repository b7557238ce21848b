WITH versions AS (
    SELECT * FROM seen_stores s
    WHERE updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_stores e
        WHERE e.store_id = s.store_id AND e.run < s.run
    )
)
SELECT store_id, store_name, city, state, region, store_type,
       md5(store_id || '|' || updated_at) AS scd_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY store_id ORDER BY run) AS valid_to
FROM versions
