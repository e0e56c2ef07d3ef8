WITH seen AS (SELECT DISTINCT session_id, device_type FROM shop_sessions)
SELECT
    device_type,
    count(*) AS sessions,
    round((100 * sessions / (SELECT count(*) FROM seen))::DECIMAL(30, 8), 1)::DOUBLE AS session_share_pct
FROM seen
GROUP BY device_type
