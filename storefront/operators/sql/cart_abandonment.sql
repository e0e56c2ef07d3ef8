SELECT
    count(DISTINCT user_id) FILTER (event_type = 'add_to_cart') AS atc_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers,
    atc_users - purchasers AS abandoned,
    round((100 * abandoned / nullif(atc_users, 0))::DECIMAL(30, 8), 1)::DOUBLE AS abandonment_rate_pct
FROM clean_events
