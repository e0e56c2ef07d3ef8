-- Each order line once, with a clean category and its total.
SELECT DISTINCT
    * REPLACE (
        if(contains(category, chr(13)), trim(replace(category, chr(13), ''), ' '), category) AS category
    ),
    quantity * unit_price::DECIMAL(20, 2) AS line_total
FROM shop_order_items
