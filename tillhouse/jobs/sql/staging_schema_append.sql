WITH merged AS (
    SELECT * FROM seen_customers s
    WHERE run = 1 OR updated_at > (
        SELECT coalesce(max(updated_at), '1900-01-01') FROM seen_customers e
        WHERE e.run < s.run
    )
)
SELECT DISTINCT ON (customer_id)
       customer_id, first_name, last_name, email, if(run = 1, phone, NULL) AS phone, updated_at,
       run_at AS processed_at, if(run > 1, signup_date, NULL) AS signup_date,
       if(run > 1, loyalty_tier, NULL) AS loyalty_tier
FROM merged
ORDER BY run DESC
