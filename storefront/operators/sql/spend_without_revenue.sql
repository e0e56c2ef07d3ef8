SELECT
    channel,
    spent::DOUBLE AS spend,
    count(order_id) AS orders
FROM (SELECT channel, sum(spend_usd) AS spent FROM ad_spend GROUP BY channel)
LEFT JOIN clean_orders USING (channel)
WHERE channel IS NOT NULL AND spent > 0
GROUP BY channel, spent
HAVING coalesce(sum(total_amount), 0) = 0
