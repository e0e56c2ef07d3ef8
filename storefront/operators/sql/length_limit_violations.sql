SELECT
    table_name,
    column_name,
    key_value,
    max(length(cell))::INT AS max_length,
    CASE
        WHEN column_name = 'country' THEN 50
        WHEN column_name IN ('channel', 'event_type', 'category') THEN 30
        ELSE 20
    END AS allowed_length
FROM stored_cells
WHERE length(cell) > allowed_length
GROUP BY table_name, column_name, key_value
