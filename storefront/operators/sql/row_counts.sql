SELECT
    unnest(['users', 'sessions', 'events', 'orders', 'order_items', 'ad_spend']) AS table_name,
    unnest([
        (SELECT count(*) FROM shop_users),
        (SELECT count(*) FROM shop_sessions),
        (SELECT count(*) FROM shop_events),
        (SELECT count(*) FROM shop_orders),
        (SELECT count(*) FROM shop_order_items),
        (SELECT count(*) FROM ad_spend)
    ]) AS row_count
