WITH users AS (
    SELECT
        count(DISTINCT user_id) FILTER (event_type = 'visit') AS visitors,
        count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS carts,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
    FROM clean_events
)
SELECT
    (SELECT sum(total_amount)::DOUBLE FROM clean_orders) AS total_revenue,
    (SELECT count(*) FROM clean_orders) AS total_orders,
    round((100 * buyers / nullif(visitors, 0))::DECIMAL(30, 8), 2)::DOUBLE AS cvr_pct,
    round((100 * (carts - buyers) / nullif(carts, 0))::DECIMAL(30, 8), 1)::DOUBLE AS cart_abandonment_pct
FROM users
