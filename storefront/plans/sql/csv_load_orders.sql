SELECT DISTINCT ON (order_id)
    fields[1] AS order_id,
    fields[2] AS user_id,
    try_cast(fields[3] AS TIMESTAMP) AS order_ts,
    try_cast(fields[4] AS DECIMAL(10, 2)) AS total_amount,
    if(contains(fields[5], chr(13)), trim(replace(fields[5], chr(13), ''), ' '), fields[5]) AS channel,
    fields[6] AS device_type,
    try_cast(fields[7] AS INT) AS coupon_used,
    fields[8] AS coupon_code,
    line_id
FROM csv_records
WHERE target_table = 'orders' AND fault IS NULL
ORDER BY line_id
