WITH typed AS (SELECT DISTINCT event_id, event_type FROM clean_events)
SELECT
    event_type,
    count(*) AS event_count,
    round((100 * event_count / (SELECT count(*) FROM typed))::DECIMAL(30, 8), 1)::DOUBLE AS pct_of_total
FROM typed
GROUP BY event_type
