SELECT
    *,
    orders_both
        * (SELECT count(DISTINCT order_id) FROM shop_order_items WHERE product_id IS NOT NULL)
        / (orders_a * orders_b) AS lift
FROM product_pairs
