SELECT
    user_id,
    first_visit_date,
    first_visit_date + 28 AS send_date,
    (count(DISTINCT week_number) FILTER (week_number > 0))::INT AS active_weeks,
    max(visit_date) AS last_visit_date
FROM visit_days
WHERE week_number < 4 AND first_visit_date + 28 <= (SELECT max(visit_date) FROM visit_days)
GROUP BY user_id, first_visit_date
