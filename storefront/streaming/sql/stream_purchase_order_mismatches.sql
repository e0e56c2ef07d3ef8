WITH records AS (
    SELECT 'purchase_without_order' AS problem, event_id AS record_id, user_id, event_ts AS record_ts
    FROM user_events
    WHERE event_type = 'purchase'
    UNION
    SELECT 'order_without_purchase', order_id, user_id, order_ts FROM user_orders
)
SELECT *
FROM records AS r
WHERE NOT EXISTS (
    SELECT 1
    FROM records
    WHERE user_id = r.user_id
        AND problem <> r.problem
        AND record_ts BETWEEN r.record_ts - INTERVAL 300 SECOND AND r.record_ts + INTERVAL 300 SECOND
)
