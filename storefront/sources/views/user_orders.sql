-- The orders that have a user and a time, with the time of that user's first order.
SELECT *, min(order_ts) OVER (PARTITION BY user_id) AS first_order_ts
FROM clean_orders
WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
