WITH lines AS (
    SELECT *, json_array(order_id, order_date, order_status, quantity, unit_price)::VARCHAR AS content
    FROM seen_sold
), merged AS (
    SELECT * FROM lines s
    WHERE run = 1 OR order_date >= (
        SELECT coalesce(max(order_date), '1900-01-01') FROM lines e
        WHERE e.run < s.run
    )
), fact AS (
    SELECT DISTINCT ON (order_item_id) * FROM merged ORDER BY run DESC
)
SELECT order_item_id,
       CASE WHEN f.content IS NULL THEN 'missing' WHEN s.content IS NULL THEN 'extra' ELSE 'stale' END AS problem,
       f.amount::DECIMAL(21, 2) AS fact_amount, s.amount::DECIMAL(21, 2) AS source_amount
FROM fact f FULL JOIN (FROM lines WHERE run = 3) s USING (order_item_id)
WHERE f.content IS DISTINCT FROM s.content
