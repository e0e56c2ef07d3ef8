WITH members AS (SELECT *, strftime(first_visit_date, '%Y-%m') AS cohort FROM visit_days)
SELECT
    cohort,
    week_number,
    count(DISTINCT user_id) AS active_users,
    (SELECT count(DISTINCT user_id) FROM members WHERE cohort = m.cohort) AS cohort_size
FROM members AS m
WHERE week_number < 12
GROUP BY cohort, week_number
