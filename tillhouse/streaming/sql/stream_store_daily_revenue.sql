SELECT store_id, order_date::DATE AS order_day,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(31, 2) AS amount
FROM sold
GROUP BY ALL
