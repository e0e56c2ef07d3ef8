WITH entries AS (
    SELECT channel, strftime(order_ts, '%Y-%m') AS booked, total_amount FROM clean_orders
    UNION ALL BY NAME SELECT channel, strftime(spend_date, '%Y-%m') AS booked, spend_usd FROM ad_spend
)
SELECT
    channel,
    year_month,
    coalesce(sum(total_amount) FILTER (booked = year_month), 0)::DOUBLE AS revenue,
    coalesce(sum(spend_usd) FILTER (booked = year_month), 0)::DOUBLE AS spend,
    if(spend > 0, revenue / spend, NULL) AS roas,
    if(sum(spend_usd) > 0, coalesce(sum(total_amount), 0) / sum(spend_usd), NULL) AS roas_to_date
FROM (SELECT DISTINCT channel, booked AS year_month FROM entries)
JOIN entries USING (channel)
WHERE booked <= year_month
GROUP BY channel, year_month
