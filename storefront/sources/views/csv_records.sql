-- Every line but the headers, with its fields as text and the first rule that it breaks alone.
-- A layout lists per field a type or a length limit, with ? if it may be null and = before a default.
WITH layouts (target_table, layout) AS (
    VALUES
        ('users', ['20', 'date', '30', '20', '50?=India']),
        ('sessions', ['20', '20', 'date', '30', '20', 'int?=0']),
        ('events', ['20', '20', '20?', '30', 'time', '30', '20']),
        ('orders', ['20', '20', 'time', 'money', '30', '20', 'int?=0', '20?']),
        ('order_items', ['20', '20', '20', '30', 'money', 'int=1']),
        ('ad_spend', ['date', '30', 'money'])
),
lines AS (
    SELECT
        line_id,
        target_table,
        layout,
        regexp_replace(line_text, '\r$', '') || ',' AS record,
        regexp_extract_all(record, '("(?:[^"]|"")*"|[^,"]*),', 1) AS cells,
        array_to_string(cells, ',') || ',' = record AND len(cells) = len(layout) AS well_formed
    FROM csv_lines
    LEFT JOIN layouts USING (target_table)
    WHERE line_no <> 1
),
cells AS (
    SELECT
        line_id,
        place,
        regexp_extract(rule, '\w+') AS kind,
        contains(rule, '?') AS optional,
        if(starts_with(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell) AS bare,
        CASE bare WHEN '' THEN string_split(rule, '=')[2] WHEN '\N' THEN NULL ELSE bare END AS field
    FROM (
        SELECT line_id, unnest(cells) AS cell, unnest(layout) AS rule, generate_subscripts(cells, 1) AS place
        FROM lines
        WHERE well_formed
    )
),
checked AS (
    SELECT
        line_id,
        list(field ORDER BY place) AS fields,
        bool_or(field IS NOT NULL AND NOT coalesce(CASE kind
            WHEN 'date' THEN length(field) = 10 AND try_cast(field AS DATE)::TEXT = field
            WHEN 'time' THEN length(field) = 19 AND try_cast(field AS TIMESTAMP)::TEXT = field
            WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'money' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND abs(try_cast(field AS DECIMAL(12, 2))) < 1e8
            ELSE true
        END, false)) AS unreadable,
        bool_or(field IS NULL AND NOT optional) AS incomplete,
        bool_or(length(field) > try_cast(kind AS INT)) AS overlong
    FROM cells
    GROUP BY line_id
)
SELECT
    line_id,
    target_table,
    record = ',' AS is_blank,
    CASE
        WHEN checked.line_id IS NULL THEN 'malformed'
        WHEN unreadable THEN 'bad_value'
        WHEN incomplete THEN 'missing'
        WHEN overlong THEN 'too_long'
    END AS fault,
    if(fault IS NULL, checked.fields, NULL) AS fields
FROM lines
LEFT JOIN checked USING (line_id)
