WITH quarters AS (
    SELECT
        date_trunc('quarter', event_ts) AS begins,
        count(DISTINCT user_id) FILTER (event_type = 'visit' AND device_type = 'mobile') AS mobile_visitors,
        count(DISTINCT user_id) FILTER (event_type = 'purchase' AND device_type = 'mobile') AS mobile_buyers,
        count(DISTINCT user_id) FILTER (event_type = 'visit' AND device_type = 'desktop') AS desktop_visitors,
        count(DISTINCT user_id) FILTER (event_type = 'purchase' AND device_type = 'desktop') AS desktop_buyers
    FROM user_events
    GROUP BY begins
    HAVING bool_or(event_type = 'visit')
),
order_values AS (
    SELECT date_trunc('quarter', order_ts) AS begins, avg(total_amount) AS mobile_aov
    FROM clean_orders
    WHERE device_type = 'mobile'
    GROUP BY begins
)
SELECT
    year(begins) || '-Q' || quarter(begins) AS quarter,
    mobile_visitors,
    mobile_buyers / nullif(mobile_visitors, 0) AS mobile_cvr,
    desktop_buyers / nullif(desktop_visitors, 0) AS desktop_cvr,
    mobile_aov,
    (desktop_cvr - mobile_cvr) / 2 * mobile_visitors * mobile_aov AS extra_revenue
FROM quarters
LEFT JOIN order_values USING (begins)
