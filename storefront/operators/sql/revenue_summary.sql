SELECT
    count(order_id) AS total_orders,
    sum(total_amount)::DOUBLE AS total_revenue,
    round(avg(total_amount)::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value,
    min(total_amount)::DOUBLE AS min_order,
    max(total_amount)::DOUBLE AS max_order,
    sum(coupon_used)::BIGINT AS orders_with_coupon,
    round((100 * orders_with_coupon / total_orders)::DECIMAL(30, 8), 1)::DOUBLE AS coupon_usage_pct
FROM clean_orders
