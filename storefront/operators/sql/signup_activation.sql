SELECT
    strftime(signup_date, '%Y-%m') AS year_month,
    signup_channel AS channel,
    count(DISTINCT user_id) AS signups,
    count(DISTINCT user_id) FILTER (order_ts::DATE - signup_date BETWEEN 0 AND 30) AS activated,
    100 * activated / signups AS activation_pct
FROM first_signups
LEFT JOIN clean_orders USING (user_id)
WHERE signup_date + 30 <= (SELECT max(order_ts)::DATE FROM clean_orders)
GROUP BY 1, 2
