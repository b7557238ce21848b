WITH totals AS (
    SELECT product_id, sum(amount)::DECIMAL(31, 2) AS amount FROM sold WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, row_number() OVER ranking AS place, amount,
       (sum(amount) OVER ranking)::DECIMAL(31, 2) AS running_amount,
       (sum(amount) OVER ranking)::DOUBLE / (sum(amount) OVER ())::DOUBLE AS running_share
FROM totals
WINDOW ranking AS (ORDER BY amount DESC, product_id)
