WITH checked AS (
    SELECT
        table_name,
        key_value,
        cells['user_id'] AS user_id,
        cells['order_id'] AS order_id,
        CASE
            WHEN list_bool_or([
                cell.value IS NULL
                    AND cell.key NOT IN ('country', 'duration_sec', 'coupon_used', 'coupon_code')
                    AND (table_name, cell.key) <> ('events', 'session_id')
                FOR cell IN map_entries(cells)
            ]) THEN 'missing'
            WHEN list_bool_or([
                length(cell.value) > CASE
                    WHEN cell.key = 'country' THEN 50
                    WHEN cell.key IN ('channel', 'event_type', 'category') THEN 30
                    ELSE 20
                END
                FOR cell IN map_entries(cells)
            ]) THEN 'too_long'
        END AS fault
    FROM stored_rows
),
good_users AS (SELECT key_value FROM checked WHERE table_name = 'users' AND fault IS NULL),
good_orders AS (
    SELECT key_value FROM checked WHERE table_name = 'orders' AND fault IS NULL AND user_id IN (FROM good_users)
),
linked AS (
    SELECT
        table_name,
        key_value,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN table_name = 'order_items' AND order_id NOT IN (FROM good_orders) THEN 'orphan'
            WHEN table_name IN ('sessions', 'events', 'orders') AND user_id NOT IN (FROM good_users) THEN 'orphan'
        END AS fault
    FROM checked
),
judged AS (
    SELECT
        table_name,
        coalesce(
            fault, if(row_number() OVER (PARTITION BY table_name, key_value, fault) = 1, 'accepted', 'duplicate')
        ) AS outcome
    FROM linked
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
