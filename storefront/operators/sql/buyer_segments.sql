WITH buyers AS (
    SELECT count(*) AS orders, sum(total_amount) AS spend
    FROM clean_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
segments (least_orders, buyer_segment) AS (
    VALUES (1, '1 order (One-time buyer)'), (2, '2 orders'), (3, '3-5 orders'), (6, '6+ orders (VIP)')
)
SELECT
    buyer_segment,
    count(*) AS customers,
    round((100 * customers / (SELECT count(*) FROM buyers))::DECIMAL(30, 8), 1)::DOUBLE AS pct_of_buyers,
    round(avg(spend)::DECIMAL(30, 8), 2)::DOUBLE AS avg_lifetime_spend
FROM buyers
ASOF JOIN segments ON orders >= least_orders
GROUP BY buyer_segment
