SELECT
    event_ts::DATE AS event_date,
    count(*) AS events,
    count(*) FILTER (received_ts::DATE > event_ts::DATE) AS late_events,
    count(*) FILTER (event_id IN (SELECT event_id FROM shop_events GROUP BY event_id HAVING count(*) > 1))
        AS redelivered_events,
    floor(max(epoch_us(received_ts) - epoch_us(event_ts)) / 1000000)::BIGINT AS max_delay_sec
FROM first_copies
WHERE event_ts IS NOT NULL
GROUP BY event_date
