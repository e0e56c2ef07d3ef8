WITH months AS (
    SELECT
        strftime(visit_date, '%Y-%m') AS month,
        count(*) / count(DISTINCT visit_date) AS mean_users,
        max(users_that_day) AS peak_dau,
        count(DISTINCT user_id) AS mau
    FROM (SELECT *, count(*) OVER (PARTITION BY visit_date) AS users_that_day FROM visit_days)
    GROUP BY ALL
)
SELECT
    month,
    round(mean_users::DECIMAL(30, 8))::BIGINT AS avg_dau,
    peak_dau,
    mau,
    round((100 * mean_users / mau)::DECIMAL(30, 8), 1)::DOUBLE AS dau_mau_ratio_pct
FROM months
