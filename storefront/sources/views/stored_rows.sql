-- Every stored row of the six tables, with its declared columns as a map of text.
SELECT 'users' AS table_name, user_id AS key_value, MAP {
    'user_id': user_id, 'signup_date': signup_date::TEXT, 'channel': channel,
    'device_type': device_type, 'country': country
} AS cells FROM shop_users
UNION ALL SELECT 'sessions', session_id, MAP {
    'session_id': session_id, 'user_id': user_id, 'session_date': session_date::TEXT,
    'channel': channel, 'device_type': device_type, 'duration_sec': duration_sec::TEXT
} FROM shop_sessions
UNION ALL SELECT 'events', event_id, MAP {
    'event_id': event_id, 'user_id': user_id, 'session_id': session_id, 'event_type': event_type,
    'event_ts': epoch_us(event_ts)::TEXT, 'channel': channel, 'device_type': device_type
} FROM shop_events
UNION ALL SELECT 'orders', order_id, MAP {
    'order_id': order_id, 'user_id': user_id, 'order_ts': epoch_us(order_ts)::TEXT,
    'total_amount': total_amount::TEXT, 'channel': channel, 'device_type': device_type,
    'coupon_used': coupon_used::TEXT, 'coupon_code': coupon_code
} FROM shop_orders
UNION ALL SELECT 'order_items', item_id, MAP {
    'item_id': item_id, 'order_id': order_id, 'product_id': product_id, 'category': category,
    'unit_price': unit_price::TEXT, 'quantity': quantity::TEXT
} FROM shop_order_items
UNION ALL SELECT 'ad_spend', spend_id::TEXT, MAP {
    'spend_id': spend_id::TEXT, 'spend_date': spend_date::TEXT, 'channel': channel,
    'spend_usd': spend_usd::TEXT
} FROM ad_spend
