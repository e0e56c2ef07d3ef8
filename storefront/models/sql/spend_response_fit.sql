WITH points AS (
    SELECT
        channel,
        sum(spend_usd)::DOUBLE AS x,
        (
            SELECT count(DISTINCT user_id)
            FROM user_events
            WHERE event_type = 'visit' AND channel = s.channel AND event_ts::DATE = s.spend_date
        ) AS y
    FROM ad_spend AS s
    WHERE channel IS NOT NULL AND spend_date IS NOT NULL AND spend_usd IS NOT NULL
    GROUP BY channel, spend_date
)
SELECT
    channel,
    count(*) AS days,
    regr_slope(y, x) AS visitors_per_dollar,
    regr_intercept(y, x) AS base_visitors,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY channel
HAVING count(DISTINCT x) >= 2
