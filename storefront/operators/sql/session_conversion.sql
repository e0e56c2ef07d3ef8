WITH browsed AS (
    SELECT
        session_id,
        if(contains(channel, chr(13)), trim(replace(channel, chr(13), ''), ' '), channel) AS channel,
        device_type,
        max(duration_sec) AS duration
    FROM shop_sessions
    GROUP BY 1, 2, 3
)
SELECT
    channel,
    device_type,
    count(*) AS sessions,
    count(*) FILTER (
        session_id IN (SELECT session_id FROM shop_events GROUP BY ALL HAVING count(DISTINCT event_id) = 1)
    ) AS bounced,
    count(*) FILTER (session_id IN (SELECT session_id FROM clean_events WHERE event_type = 'purchase')) AS converted,
    avg((session_id IN (SELECT session_id FROM clean_events WHERE event_type = 'purchase') IS TRUE)::INT) * 100
        AS session_cvr_pct,
    avg(duration) FILTER (duration >= 0) AS avg_duration_sec
FROM browsed
GROUP BY channel, device_type
