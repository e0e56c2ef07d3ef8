SELECT
    strftime(visit_date, '%Y-%m') AS year_month,
    monthname(visit_date) AS month,
    count(DISTINCT user_id) AS mau
FROM visit_days
GROUP BY ALL
