WITH steps AS (
    SELECT
        event_type AS from_type,
        lead(event_type) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS to_type,
        count(*) OVER (PARTITION BY event_type) AS departures
    FROM first_copies
    WHERE session_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT from_type, to_type, count(*) AS transitions, 100 * transitions / departures AS share_pct
FROM steps
GROUP BY from_type, to_type, departures
