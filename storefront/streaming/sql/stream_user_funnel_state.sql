SELECT
    user_id,
    min(event_ts) FILTER (step = 1) AS first_visit_ts,
    min(event_ts) FILTER (step = 2) AS first_view_ts,
    min(event_ts) FILTER (step = 3) AS first_cart_ts,
    min(event_ts) FILTER (step = 4) AS first_checkout_ts,
    min(event_ts) FILTER (step = 5) AS first_purchase_ts,
    arg_max(event_type, step) AS furthest_stage,
    max(event_ts) AS last_event_ts
FROM stage_events
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY user_id
