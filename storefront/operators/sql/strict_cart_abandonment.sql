WITH bought AS (SELECT DISTINCT user_id, device_type FROM clean_events WHERE event_type = 'purchase'),
carts AS (
    SELECT DISTINCT
        user_id,
        device_type,
        EXISTS (
            SELECT 1 FROM bought AS b
            WHERE b.user_id = e.user_id AND b.device_type IS NOT DISTINCT FROM e.device_type
        ) AS here,
        EXISTS (SELECT 1 FROM bought AS b WHERE b.user_id = e.user_id) AS anywhere
    FROM clean_events AS e
    WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL
)
SELECT
    device_type,
    count(*) AS atc_users,
    count(*) FILTER (here) AS bought_same_device,
    count(*) FILTER (anywhere AND NOT here) AS bought_elsewhere,
    count(*) FILTER (NOT anywhere) AS abandoned,
    100 * abandoned / atc_users AS abandonment_rate_pct
FROM carts
GROUP BY device_type
