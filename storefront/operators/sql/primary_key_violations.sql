SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT map_values(cells)) AS versions
FROM stored_rows
GROUP BY ALL
HAVING count(*) > 1
