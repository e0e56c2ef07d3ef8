-- What a load of all six tables makes of each record. The key is field 1, the foreign key field 2.
WITH users AS (SELECT fields[1] FROM csv_records WHERE target_table = 'users' AND fault IS NULL),
known_orders AS (
    SELECT fields[1] FROM csv_records WHERE target_table = 'orders' AND fields[2] IN (FROM users)
),
linked AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN target_table = 'order_items' AND fields[2] NOT IN (FROM known_orders) THEN 'orphan'
            WHEN target_table IN ('sessions', 'events', 'orders') AND fields[2] NOT IN (FROM users) THEN 'orphan'
        END AS fault
    )
    FROM csv_records
    WHERE NOT is_blank
)
SELECT
    line_id,
    target_table,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN target_table = 'ad_spend' THEN 'loaded'
        WHEN line_id = min(line_id) OVER (PARTITION BY target_table, fields[1], fault) THEN 'loaded'
        ELSE 'duplicate'
    END AS outcome,
    fields
FROM linked
