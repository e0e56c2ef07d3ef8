SELECT
    strftime(order_ts, '%Y-%m') AS year_month,
    monthname(order_ts) AS month,
    count(DISTINCT user_id) AS paying_users,
    count(DISTINCT user_id) FILTER (order_ts = first_order_ts) AS new_buyers,
    count(DISTINCT user_id) FILTER (order_ts > first_order_ts) AS returning_buyers
FROM user_orders
GROUP BY ALL
