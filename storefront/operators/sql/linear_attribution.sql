WITH touches AS (
    SELECT DISTINCT user_id, event_ts, channel
    FROM user_events
    WHERE event_type = 'visit' AND channel IS NOT NULL
),
shares AS (
    SELECT t.channel, coalesce(o.total_amount, 0) AS amount, 1 / count(*) OVER (PARTITION BY o.order_id) AS part
    FROM clean_orders AS o
    LEFT JOIN touches AS t
        ON t.user_id = o.user_id AND t.event_ts BETWEEN o.order_ts - INTERVAL 720 HOUR AND o.order_ts
)
SELECT channel, fsum(part) AS attributed_orders, fsum(part * amount) AS attributed_revenue
FROM shares
GROUP BY channel
