WITH orphans AS (
    SELECT 'sessions' AS table_name, 'user_id' AS column_name, user_id AS missing_key
    FROM shop_sessions ANTI JOIN shop_users USING (user_id)
    UNION ALL SELECT 'events', 'user_id', user_id FROM shop_events ANTI JOIN shop_users USING (user_id)
    UNION ALL SELECT 'orders', 'user_id', user_id FROM shop_orders ANTI JOIN shop_users USING (user_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
