WITH staff AS (
    SELECT day::DATE AS as_of, employee_id, store_id, is_active
    FROM generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH) AS months (day)
    JOIN employee_history ON valid_from <= day AND day < coalesce(valid_to, 'infinity')
)
SELECT s.as_of, s.store_id, count(*) AS employees, count(*) FILTER (s.is_active) AS active,
       count(*) FILTER (e.employee_id IS NULL OR e.store_id IS DISTINCT FROM s.store_id) AS arrivals
FROM staff s LEFT JOIN staff e ON e.employee_id = s.employee_id AND e.as_of = s.as_of - INTERVAL 1 MONTH
WHERE s.as_of >= DATE '2025-03-01'
GROUP BY ALL
