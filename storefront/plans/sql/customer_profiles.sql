SELECT
    user_id,
    signup_date,
    signup_channel AS channel,
    (SELECT count(DISTINCT session_id) FROM shop_sessions WHERE user_id = u.user_id) AS sessions,
    (SELECT count(DISTINCT event_id) FROM shop_events WHERE user_id = u.user_id) AS events,
    (SELECT max(event_ts) FROM shop_events WHERE user_id = u.user_id) AS last_event_ts,
    (SELECT coalesce(max(step), 0) FROM stage_events WHERE user_id = u.user_id) AS furthest_stage,
    (SELECT count(*) FROM clean_orders WHERE user_id = u.user_id) AS orders,
    (SELECT coalesce(sum(total_amount), 0)::DOUBLE FROM clean_orders WHERE user_id = u.user_id) AS lifetime_spend
FROM first_signups AS u
