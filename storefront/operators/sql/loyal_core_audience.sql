SELECT
    user_id,
    first_visit_date,
    max(visit_date) AS last_visit_date,
    (SELECT count(*) FROM clean_orders WHERE user_id = v.user_id) AS orders,
    (SELECT coalesce(sum(total_amount), 0)::DOUBLE FROM clean_orders WHERE user_id = v.user_id) AS revenue
FROM visit_days AS v
GROUP BY user_id, first_visit_date
HAVING count(DISTINCT week_number) FILTER (week_number BETWEEN 1 AND 8) = 8
