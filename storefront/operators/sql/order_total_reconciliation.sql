WITH compared AS (
    SELECT
        order_id,
        count(item_id) AS line_count,
        count(o.order_id) > 0 AS has_order,
        any_value(total_amount) AS charged,
        any_value(coupon_used) AS coupon,
        if(bool_and(line_total IS NOT NULL), sum(line_total), NULL) AS summed
    FROM clean_orders AS o
    FULL JOIN clean_lines USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY 1
)
SELECT
    order_id,
    line_count,
    charged::DOUBLE AS order_total,
    summed::DOUBLE AS lines_total,
    (charged - summed)::DOUBLE AS difference,
    CASE
        WHEN NOT has_order THEN 'no_order'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN charged IS NULL OR summed IS NULL THEN 'unknown'
        WHEN charged = summed THEN 'match'
        WHEN coupon = 1 AND charged >= 0 AND charged < summed THEN 'discounted'
        ELSE 'mismatch'
    END AS status
FROM compared
