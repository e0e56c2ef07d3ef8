-- Each order once, with a clean channel.
SELECT DISTINCT * REPLACE (
    if(contains(channel, chr(13)), trim(replace(channel, chr(13), ''), ' '), channel) AS channel
)
FROM shop_orders
