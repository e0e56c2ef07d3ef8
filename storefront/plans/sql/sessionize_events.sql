WITH paused AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 1800 SECOND AS after_pause
    FROM first_copies
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM paused
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS duration_sec,
    count(*) AS events,
    first(channel ORDER BY event_ts, event_id) AS channel,
    first(device_type ORDER BY event_ts, event_id) AS device_type
FROM numbered
GROUP BY user_id, session_no
