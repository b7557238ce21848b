WITH versions AS (
    SELECT DISTINCT customer_id, first_name, last_name, run_at
    FROM seen_wide
    WHERE customer_id IS NOT NULL
)
SELECT * EXCLUDE (run_at), md5(customer_id || '|' || run_at) AS scd_id, run_at AS valid_from,
       lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM versions
