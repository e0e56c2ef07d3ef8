WITH coded AS (
    SELECT
        *,
        if(contains(coupon_code, chr(13)), trim(replace(coupon_code, chr(13), ''), ' '), coupon_code) AS code,
        max(order_ts) OVER (PARTITION BY user_id) AS last_order_ts
    FROM user_orders
)
SELECT
    code AS coupon_code,
    count(*) AS orders,
    coalesce(sum(total_amount), 0)::DOUBLE AS revenue,
    count(DISTINCT user_id) FILTER (order_ts = first_order_ts) AS new_buyers,
    count(DISTINCT user_id) FILTER (order_ts = first_order_ts AND order_ts < last_order_ts) AS returned_buyers
FROM coded
WHERE coupon_used = 1 AND code <> ''
GROUP BY code
