SELECT
    grouping(year_month, channel, device_type)::INT AS rolled_up,
    year_month,
    channel,
    device_type,
    count(DISTINCT user_id) FILTER (step = 1) AS visitors,
    count(DISTINCT user_id) FILTER (step = 2) AS viewers,
    count(DISTINCT user_id) FILTER (step = 3) AS atc_users,
    count(DISTINCT user_id) FILTER (step = 4) AS checkout_users,
    count(DISTINCT user_id) FILTER (step = 5) AS purchasers
FROM (SELECT *, strftime(event_ts, '%Y-%m') AS year_month FROM stage_events)
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY CUBE (year_month, channel, device_type)
HAVING count(*) > 0
