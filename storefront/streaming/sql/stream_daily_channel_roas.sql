WITH days AS (
    SELECT order_ts::DATE AS order_date, channel, count(*) AS orders, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
    FROM clean_orders
    WHERE order_ts IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT
    days.*,
    coalesce(sum(spend_usd), 0)::DOUBLE AS spend,
    if(spend > 0, revenue / spend, NULL) AS roas
FROM days
LEFT JOIN ad_spend ON spend_date = order_date AND ad_spend.channel = days.channel
GROUP BY order_date, days.channel, orders, revenue
