SELECT
    category,
    round(avg(total_amount)::DECIMAL(30, 8), 2)::DOUBLE AS avg_order_value,
    count(DISTINCT order_id) AS order_count,
    round(avg(unit_price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_unit_price
FROM clean_lines
JOIN clean_orders USING (order_id)
GROUP BY ALL
