WITH buyers AS (
    SELECT
        user_id,
        ((SELECT max(order_ts)::DATE FROM user_orders) - max(order_ts)::DATE)::INT AS recency_days,
        count(*) AS orders,
        coalesce(sum(total_amount), 0)::DOUBLE AS spend
    FROM user_orders
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
