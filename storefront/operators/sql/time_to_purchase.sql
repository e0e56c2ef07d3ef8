WITH arrivals AS (
    SELECT DISTINCT ON (user_id) user_id, event_ts, channel
    FROM user_events
    WHERE event_type = 'visit'
    ORDER BY user_id, event_ts, channel NULLS LAST
),
waits AS (
    SELECT a.channel, (epoch_us(p.event_ts) - epoch_us(a.event_ts)) // 1000000 AS wait
    FROM arrivals AS a
    ASOF LEFT JOIN (SELECT * FROM user_events WHERE event_type = 'purchase') AS p
        ON a.user_id = p.user_id AND a.event_ts <= p.event_ts
)
SELECT
    channel,
    count(*) AS visitors,
    count(wait) AS buyers,
    avg(wait) AS mean_sec,
    list(wait ORDER BY wait NULLS LAST)[(50 * buyers + 99) // 100] AS median_sec,
    list(wait ORDER BY wait NULLS LAST)[(90 * buyers + 99) // 100] AS p90_sec
FROM waits
GROUP BY channel
