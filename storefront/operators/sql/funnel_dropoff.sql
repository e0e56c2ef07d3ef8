WITH steps AS (SELECT step, event_type, count(DISTINCT user_id) AS users FROM stage_events GROUP BY ALL)
SELECT
    here.event_type AS from_stage,
    later.event_type AS to_stage,
    here.users - later.users AS users_lost,
    (100 - round((100 * later.users / nullif(here.users, 0))::DECIMAL(30, 8), 1))::DOUBLE AS dropoff_pct,
    rank() OVER (ORDER BY here.users - later.users DESC) = 1 AS biggest_leak
FROM steps AS here
ASOF JOIN steps AS later ON here.step < later.step
