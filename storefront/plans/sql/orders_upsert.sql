WITH winners AS (
    SELECT DISTINCT ON (order_id) * FROM order_revisions ORDER BY order_id, revised_ts DESC, revision_id DESC
)
SELECT *, NULL::BIGINT AS revision_id FROM clean_orders ANTI JOIN winners USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_ts, cancelled) REPLACE (
    if(contains(channel, chr(13)), trim(replace(channel, chr(13), ''), ' '), channel) AS channel
)
FROM winners
WHERE NOT cancelled
