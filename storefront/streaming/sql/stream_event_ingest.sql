SELECT *
FROM clean_events
WHERE event_ts IS NOT NULL
    AND length(event_id) <= 20
    AND length(user_id) <= 20
    AND coalesce(length(session_id), 0) <= 20
    AND length(event_type) <= 30
    AND length(channel) <= 30
    AND length(device_type) <= 20
    AND user_id IN (SELECT user_id FROM shop_users)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
