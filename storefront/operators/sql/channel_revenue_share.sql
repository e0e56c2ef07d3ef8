WITH sales AS (
    SELECT channel, sum(total_amount) AS earned, count(*) AS orders, avg(total_amount) AS per_order
    FROM clean_orders
    GROUP BY ALL
)
SELECT
    channel,
    round(earned)::DOUBLE AS revenue,
    round((100 * earned / (SELECT nullif(sum(earned), 0) FROM sales))::DECIMAL(30, 8), 1)::DOUBLE
        AS revenue_share_pct,
    orders,
    round(per_order::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value
FROM sales
