SELECT
    count(*) FILTER (target_table = 'orders') AS total_orders,
    (sum(try_cast(fields[4] AS DECIMAL(10, 2))) FILTER (target_table = 'orders'))::DOUBLE AS total_revenue,
    count(DISTINCT fields[2]) FILTER (target_table = 'events' AND event_type = 'visit') AS visitors,
    count(DISTINCT fields[2]) FILTER (target_table = 'events' AND event_type = 'add_to_cart') AS atc_users,
    count(DISTINCT fields[2]) FILTER (target_table = 'events' AND event_type = 'purchase') AS purchasers,
    round((100 * purchasers / nullif(visitors, 0))::DECIMAL(30, 8), 2)::DOUBLE AS cvr_pct,
    round((100 * (atc_users - purchasers) / nullif(atc_users, 0))::DECIMAL(30, 8), 1)::DOUBLE AS cart_abandonment_pct
FROM (
    SELECT *, if(contains(fields[4], chr(13)), trim(replace(fields[4], chr(13), ''), ' '), fields[4]) AS event_type
    FROM csv_outcomes
    WHERE outcome = 'loaded'
)
