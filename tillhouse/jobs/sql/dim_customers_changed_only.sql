WITH versions AS (
    SELECT *, [first_name, last_name, email, loyalty_tier] AS tracked FROM seen_customers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY run)
)
SELECT customer_id, (row_number() OVER life)::INT AS version_no, first_name, last_name, email, loyalty_tier,
       run_at AS valid_from, lead(run_at) OVER life AS valid_to
FROM versions
WINDOW life AS (PARTITION BY customer_id ORDER BY run)
