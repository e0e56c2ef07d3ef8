SELECT
    user_id,
    cart_ts,
    next_purchase_ts,
    CASE
        WHEN next_purchase_ts IS NULL THEN 'never'
        WHEN next_purchase_ts <= cart_ts + INTERVAL 24 HOUR THEN 'within_24h'
        WHEN next_purchase_ts <= cart_ts + INTERVAL 72 HOUR THEN 'within_72h'
        ELSE 'later'
    END AS recovery
FROM cart_sequels
WHERE cart_ts + INTERVAL 1 HOUR < next_move_ts
    AND cart_ts + INTERVAL 1 HOUR <= (SELECT max(event_ts) FROM user_events)
