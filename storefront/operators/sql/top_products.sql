SELECT
    product_id,
    category,
    count(DISTINCT order_id) AS times_ordered,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_total)::DOUBLE AS total_revenue,
    round(avg(unit_price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_price
FROM clean_lines
WHERE product_id IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, product_id, category NULLS LAST
LIMIT 10
