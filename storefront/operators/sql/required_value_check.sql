SELECT
    table_name,
    column_name,
    count(*) AS total_rows,
    count(*) FILTER (cell IS NULL) AS null_rows,
    count(*) FILTER (trim(cell, ' ' || chr(9) || chr(10) || chr(13)) = '') AS blank_rows,
    null_rows = 0 AS passed
FROM stored_cells
WHERE column_name NOT IN ('country', 'duration_sec', 'coupon_used', 'coupon_code')
    AND (table_name, column_name) <> ('events', 'session_id')
GROUP BY table_name, column_name
