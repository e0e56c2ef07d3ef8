-- The retention of the January to March cohorts in each of the weeks 0 to 11.
WITH members AS (
    SELECT monthname(first_visit_date) AS cohort_month, list(week_number) AS weeks
    FROM visit_days
    WHERE month(first_visit_date) <= 3
    GROUP BY user_id, first_visit_date
)
SELECT
    cohort_month,
    week_number,
    count(*) AS cohort_size,
    round((100 * avg(list_contains(weeks, week_number)::INT))::DECIMAL(30, 8), 1)::DOUBLE AS retention_pct
FROM (SELECT *, unnest(range(12))::INT AS week_number FROM members)
GROUP BY ALL
