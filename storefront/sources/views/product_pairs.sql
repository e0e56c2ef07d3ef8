-- The pairs of products that share at least two orders.
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
HAVING count(*) >= 2
