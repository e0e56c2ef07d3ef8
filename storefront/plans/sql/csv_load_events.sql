SELECT DISTINCT ON (event_id)
    fields[1] AS event_id,
    fields[2] AS user_id,
    fields[3] AS session_id,
    cleaned[4] AS event_type,
    try_cast(fields[5] AS TIMESTAMP) AS event_ts,
    cleaned[6] AS channel,
    cleaned[7] AS device_type,
    line_id,
    event_ts::DATE AS event_date
FROM (
    SELECT *, [if(contains(f, chr(13)), trim(replace(f, chr(13), ''), ' '), f) FOR f IN fields] AS cleaned
    FROM csv_records
    WHERE target_table = 'events' AND fault IS NULL
)
ORDER BY line_id
