-- Each user's visit dates, with their first one and the whole weeks since.
SELECT DISTINCT
    user_id,
    event_ts::DATE AS visit_date,
    min(event_ts::DATE) OVER (PARTITION BY user_id) AS first_visit_date,
    ((visit_date - first_visit_date) // 7)::INT AS week_number
FROM user_events
WHERE event_type = 'visit'
