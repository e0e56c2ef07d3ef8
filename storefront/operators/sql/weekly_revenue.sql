-- The ISO week, except that days in a neighbouring year's ISO week become week 0 or 53.
SELECT
    year(order_ts)::INT AS year,
    CASE sign(isoyear(order_ts) - year(order_ts)) WHEN -1 THEN 0 WHEN 1 THEN 53 ELSE week(order_ts) END::INT
        AS week_num,
    date_trunc('week', order_ts)::DATE AS week_start,
    count(order_id) AS orders,
    sum(total_amount)::DOUBLE AS weekly_revenue,
    round(avg(total_amount)::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value
FROM clean_orders
WHERE order_ts IS NOT NULL
GROUP BY 1, 2, 3
