-- Every stored event row, with carriage returns cleaned from its labels.
SELECT * REPLACE (
    if(contains(event_type, chr(13)), trim(replace(event_type, chr(13), ''), ' '), event_type) AS event_type,
    if(contains(channel, chr(13)), trim(replace(channel, chr(13), ''), ' '), channel) AS channel,
    if(contains(device_type, chr(13)), trim(replace(device_type, chr(13), ''), ' '), device_type) AS device_type
)
FROM shop_events
