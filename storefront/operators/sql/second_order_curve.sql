WITH buyers AS (
    SELECT
        min(order_ts::DATE) FILTER (order_ts::DATE > first_order_ts::DATE) AS second_day,
        coalesce(second_day, (SELECT max(order_ts)::DATE FROM user_orders)) - first_order_ts::DATE AS days
    FROM user_orders
    GROUP BY user_id, first_order_ts
),
weeks AS (
    SELECT
        week_number,
        count(*) AS waiting,
        count(second_day) FILTER (days // 7 = week_number) AS returned
    FROM (SELECT DISTINCT (days // 7)::INT AS week_number FROM buyers)
    JOIN buyers ON days // 7 >= week_number
    GROUP BY week_number
)
SELECT
    *,
    100 - 100 * (SELECT product(1 - returned / waiting) FROM weeks WHERE week_number <= w.week_number)
        AS returned_by_now_pct
FROM weeks AS w
