-- Lower case without accents stands in for the Unicode collation; for Latin letters they agree.
WITH labels AS (
    SELECT
        unnest(['event_type', 'channel', 'device_type']) AS column_name,
        unnest([event_type, channel, device_type]) AS spelling
    FROM clean_events
),
spellings AS (SELECT *, count(*) AS row_count FROM labels WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT
    *,
    first(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS canonical,
    (sum(row_count) OVER alike)::BIGINT AS merged_rows
FROM spellings
WINDOW alike AS (PARTITION BY column_name, lower(strip_accents(spelling)))
