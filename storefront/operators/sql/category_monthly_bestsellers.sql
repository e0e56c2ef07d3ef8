SELECT
    strftime(order_ts, '%Y-%m') AS year_month,
    category,
    row_number() OVER (PARTITION BY year_month, category ORDER BY sum(line_total) DESC, product_id)::INT AS place,
    product_id,
    sum(line_total)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS units_sold
FROM clean_lines
JOIN clean_orders USING (order_id)
WHERE product_id IS NOT NULL AND category IS NOT NULL AND line_total IS NOT NULL AND order_ts IS NOT NULL
GROUP BY year_month, category, product_id
QUALIFY place <= 3
