SELECT
    category,
    count(DISTINCT order_id) AS orders,
    round(sum(line_total))::DOUBLE AS revenue,
    round(
        (100 * sum(line_total) / (SELECT nullif(sum(line_total), 0) FROM clean_lines))::DECIMAL(30, 8), 1
    )::DOUBLE AS revenue_share_pct,
    round(avg(unit_price)::DECIMAL(30, 8), 2)::DOUBLE AS avg_unit_price,
    sum(quantity)::BIGINT AS units_sold
FROM clean_lines
GROUP BY category
