WITH lines AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sold
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(amount)::DECIMAL(31, 2) AS amount
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
