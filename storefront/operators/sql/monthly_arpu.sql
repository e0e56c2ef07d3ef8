SELECT
    strftime(order_ts, '%Y-%m') AS year_month,
    monthname(order_ts) AS month,
    count(DISTINCT user_id) AS paying_users,
    sum(total_amount)::DOUBLE AS total_revenue,
    round((total_revenue / nullif(paying_users, 0))::DECIMAL(30, 8), 2)::DOUBLE AS arpu
FROM clean_orders
WHERE order_ts IS NOT NULL
GROUP BY 1, 2
