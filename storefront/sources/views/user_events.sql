-- The event rows that have a user and a time.
SELECT * FROM clean_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
