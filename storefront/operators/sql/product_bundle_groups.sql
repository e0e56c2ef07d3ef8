WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pairs
    WHERE 10 * orders_both >= orders_a + orders_b - orders_both
),
reachable AS (
    SELECT DISTINCT product_id, product_id AS origin
    FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (product_id) WHERE origin < partner
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY product_id
