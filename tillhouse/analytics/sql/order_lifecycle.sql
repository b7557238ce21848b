WITH captured AS (
    SELECT DISTINCT *,
           translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status
    FROM src_orders
)
SELECT order_id,
       min(updated_at) FILTER (status = 'placed') AS placed_at,
       min(updated_at) FILTER (status = 'packed') AS packed_at,
       min(updated_at) FILTER (status = 'fulfilled') AS fulfilled_at,
       min(updated_at) FILTER (status = 'voided') AS voided_at,
       min(updated_at) FILTER (status = 'refunded') AS refunded_at,
       count(*) AS versions, last(order_status ORDER BY visible_at) AS current_status,
       floor((epoch_us(fulfilled_at) - epoch_us(placed_at)) / 1e6)::BIGINT AS seconds_to_fulfil
FROM captured
GROUP BY order_id
