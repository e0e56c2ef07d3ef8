-- Each event as it was first received.
SELECT * FROM clean_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
