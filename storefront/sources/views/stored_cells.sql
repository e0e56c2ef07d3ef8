-- Every declared column of every stored row, as text.
SELECT table_name, key_value, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS cell
FROM stored_rows
