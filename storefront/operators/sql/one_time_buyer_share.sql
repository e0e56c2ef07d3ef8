SELECT
    count(*) AS buyers,
    count(*) FILTER (orders = 1) AS one_time_buyers,
    round((100 * one_time_buyers / nullif(buyers, 0))::DECIMAL(30, 8), 1)::DOUBLE AS one_time_pct,
    round(avg(spend) FILTER (orders = 1)::DECIMAL(30, 8), 2)::DOUBLE AS one_time_ltv,
    round(avg(spend) FILTER (orders > 1)::DECIMAL(30, 8), 2)::DOUBLE AS repeat_ltv
FROM (
    SELECT count(*) AS orders, sum(total_amount) AS spend
    FROM clean_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
