WITH paused AS (
    SELECT
        *,
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 1800 SECOND AS after_pause
    FROM user_events
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
    FROM paused
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(DISTINCT event_id) AS events,
    CASE
        WHEN bool_or(event_type = 'purchase') THEN 'purchased'
        WHEN bool_or(event_type = 'add_to_cart') THEN 'abandoned_cart'
        ELSE 'browsed'
    END AS outcome
FROM numbered
GROUP BY user_id, session_no
