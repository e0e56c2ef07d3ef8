SELECT user_id, cart_ts, delay_hours, cart_ts + to_hours(delay_hours) AS due_ts
FROM (SELECT *, unnest([1, 24, 72]) AS delay_hours FROM cart_sequels)
WHERE due_ts < next_move_ts AND due_ts <= (SELECT max(event_ts) FROM user_events)
