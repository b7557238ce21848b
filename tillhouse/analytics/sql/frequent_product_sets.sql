-- Each step lists the baskets of the frequent sets of one size. A set is only as frequent as its first items.
WITH twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS items
    FROM basket_items a JOIN basket_items b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 20
), threes AS (
    SELECT order_id, list_append(s.items, product_id) AS items
    FROM twos s JOIN basket_items USING (order_id)
    WHERE product_id > s.items[2]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= 20
), fours AS (
    SELECT order_id, list_append(s.items, product_id) AS items
    FROM threes s JOIN basket_items USING (order_id)
    WHERE product_id > s.items[3]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= 20
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
       len(items)::INT AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
