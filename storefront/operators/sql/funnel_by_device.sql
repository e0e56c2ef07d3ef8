WITH devices AS (
    SELECT
        device_type,
        count(DISTINCT user_id) FILTER (event_type = 'visit') AS visitors,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers,
        count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS carts
    FROM clean_events
    GROUP BY ALL
)
SELECT
    * EXCLUDE (carts),
    round((100 * purchasers / nullif(visitors, 0))::DECIMAL(30, 8), 2)::DOUBLE AS cvr_pct,
    round((100 * (carts - purchasers) / nullif(carts, 0))::DECIMAL(30, 8), 1)::DOUBLE AS cart_abandonment_pct
FROM devices
