SELECT
    table_name,
    column_name,
    if(contains(cell, chr(13)), trim(replace(cell, chr(13), ''), ' '), cell) AS value,
    count(*) AS row_count,
    count(*) FILTER (contains(cell, chr(13))) AS changed_rows
FROM stored_cells
WHERE (column_name = 'channel' AND table_name <> 'ad_spend')
    OR column_name IN ('event_type', 'category')
    OR (table_name, column_name) = ('events', 'device_type')
GROUP BY 1, 2, 3
