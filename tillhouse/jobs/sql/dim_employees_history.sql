WITH versions AS (
    SELECT * FROM seen_employees s
    WHERE updated_at > (
        SELECT coalesce(max(updated_at), '-infinity') FROM seen_employees e
        WHERE e.employee_id = s.employee_id AND e.run < s.run
    )
)
SELECT employee_id, first_name, last_name, store_id, role, is_active,
       md5(employee_id || '|' || updated_at) AS scd_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY employee_id ORDER BY run) AS valid_to
FROM versions
