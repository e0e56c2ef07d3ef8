WITH aged AS (
    SELECT
        *,
        strftime(first_order_ts, '%Y-%m') AS cohort,
        date_diff('month', first_order_ts, order_ts) AS age,
        date_diff('month', first_order_ts, max(order_ts) OVER ()) AS last_age
    FROM user_orders
),
grid AS (SELECT DISTINCT cohort, unnest(range(last_age + 1))::INT AS month_number FROM aged)
SELECT
    cohort,
    month_number,
    count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT user_id) FILTER (age = month_number) AS active_buyers,
    coalesce(sum(total_amount) FILTER (age = month_number), 0)::DOUBLE AS revenue,
    coalesce(sum(total_amount) FILTER (age <= month_number), 0)::DOUBLE / cohort_size AS ltv
FROM grid
JOIN aged USING (cohort)
GROUP BY cohort, month_number
