WITH calendar AS (
    SELECT unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY))::DATE AS day
    FROM visit_days
)
SELECT
    day,
    count(DISTINCT user_id) FILTER (visit_date = day) AS dau,
    count(DISTINCT user_id) FILTER (visit_date > day - 7) AS wau,
    count(DISTINCT user_id) AS mau,
    100 * dau / nullif(mau, 0) AS stickiness_pct
FROM calendar
LEFT JOIN visit_days ON visit_date BETWEEN day - 29 AND day
GROUP BY day
