WITH cohorts AS (
    SELECT
        *,
        monthname(first_visit_date) AS cohort_month,
        count(DISTINCT user_id) OVER (PARTITION BY month(first_visit_date)) AS members
    FROM visit_days
)
SELECT
    cohort_month,
    week_number,
    count(DISTINCT user_id) AS active_users,
    members AS cohort_size,
    round((100 * active_users / members)::DECIMAL(30, 8), 1)::DOUBLE AS retention_pct
FROM cohorts
WHERE week_number < 12
GROUP BY cohort_month, week_number, members
