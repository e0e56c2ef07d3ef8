SELECT
    coupon_used,
    count(order_id) AS orders,
    round(avg(total_amount)::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value,
    round(sum(total_amount))::DOUBLE AS total_revenue
FROM clean_orders
GROUP BY ALL
