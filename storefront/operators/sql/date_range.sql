SELECT
    min(event_ts)::DATE AS first_event,
    max(event_ts)::DATE AS last_event,
    last_event - first_event AS days_covered
FROM shop_events
