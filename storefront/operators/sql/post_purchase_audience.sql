SELECT
    user_id,
    order_id,
    order_ts,
    total_amount,
    ((SELECT max(order_ts)::DATE FROM clean_orders) - order_ts::DATE)::INT AS days_since_order,
    (
        SELECT category
        FROM clean_lines
        WHERE order_id = o.order_id AND category IS NOT NULL AND line_total IS NOT NULL
        GROUP BY category
        ORDER BY sum(line_total) DESC, category
        LIMIT 1
    ) AS top_category
FROM clean_orders AS o
WHERE user_id IN (SELECT user_id FROM clean_orders GROUP BY user_id HAVING count(*) = 1)
