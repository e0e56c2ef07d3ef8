SELECT *, NULL::BIGINT AS line_id FROM ad_spend
UNION ALL
SELECT
    (SELECT coalesce(max(spend_id), 0) FROM ad_spend) + row_number() OVER (ORDER BY line_id),
    try_cast(fields[1] AS DATE),
    fields[2],
    try_cast(fields[3] AS DECIMAL(10, 2)),
    line_id
FROM csv_records
WHERE target_table = 'ad_spend' AND fault IS NULL
