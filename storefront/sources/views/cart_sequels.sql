-- Each cart, with its user's next cart and their first purchase from then on.
WITH carts AS (SELECT DISTINCT user_id, event_ts FROM user_events WHERE event_type = 'add_to_cart'),
purchases AS (SELECT DISTINCT user_id, event_ts FROM user_events WHERE event_type = 'purchase')
SELECT
    c.user_id,
    c.event_ts AS cart_ts,
    p.event_ts AS next_purchase_ts,
    least(n.event_ts, p.event_ts, 'infinity'::TIMESTAMP) AS next_move_ts
FROM carts AS c
ASOF LEFT JOIN carts AS n ON c.user_id = n.user_id AND c.event_ts < n.event_ts
ASOF LEFT JOIN purchases AS p ON c.user_id = p.user_id AND c.event_ts <= p.event_ts
