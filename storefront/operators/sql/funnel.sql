WITH steps AS (SELECT step, event_type, count(DISTINCT user_id) AS users FROM stage_events GROUP BY ALL)
SELECT
    here.event_type AS stage,
    here.users,
    round((100 * here.users / nullif(earlier.users, 0))::DECIMAL(30, 8), 1)::DOUBLE AS stage_cvr_pct,
    round((100 * here.users / (SELECT nullif(users, 0) FROM steps WHERE step = 1))::DECIMAL(30, 8), 2)::DOUBLE
        AS overall_cvr_pct
FROM steps AS here
ASOF LEFT JOIN steps AS earlier ON here.step > earlier.step
