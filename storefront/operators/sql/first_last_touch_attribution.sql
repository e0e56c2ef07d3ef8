WITH touches AS (SELECT * FROM user_events WHERE event_type = 'visit' AND channel IS NOT NULL),
traced AS (
    SELECT
        coalesce(o.total_amount, 0) AS amount,
        first(t.channel ORDER BY t.event_ts, t.channel) AS opened_by,
        last(t.channel ORDER BY t.event_ts, t.channel) AS closed_by
    FROM clean_orders AS o
    LEFT JOIN touches AS t ON t.user_id = o.user_id AND t.event_ts <= o.order_ts
    GROUP BY o.order_id, o.total_amount
),
credits AS (
    SELECT opened_by AS channel, amount AS opened FROM traced
    UNION ALL BY NAME SELECT closed_by AS channel, amount AS closed FROM traced
)
SELECT
    channel,
    count(opened) AS first_touch_orders,
    coalesce(sum(opened), 0)::DOUBLE AS first_touch_revenue,
    count(closed) AS last_touch_orders,
    coalesce(sum(closed), 0)::DOUBLE AS last_touch_revenue
FROM credits
GROUP BY channel
