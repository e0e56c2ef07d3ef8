WITH visitors AS (
    SELECT user_id, first_visit_date, list(week_number) AS weeks FROM visit_days GROUP BY ALL
)
SELECT
    signup_channel AS channel,
    week_number,
    count(*) AS eligible_users,
    count(*) FILTER (list_contains(weeks, week_number)) AS active_users,
    100 * active_users / eligible_users AS retention_pct
FROM (SELECT *, unnest(range(12))::INT AS week_number FROM visitors)
LEFT JOIN first_signups USING (user_id)
WHERE first_visit_date + 7 * week_number + 6 <= (SELECT max(visit_date) FROM visit_days)
GROUP BY signup_channel, week_number
