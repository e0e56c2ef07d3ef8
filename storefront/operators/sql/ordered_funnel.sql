WITH RECURSIVE reached AS (
    SELECT user_id, 1 AS step, min(event_ts) AS reached_ts
    FROM user_events
    WHERE event_type = 'visit'
    GROUP BY user_id
    UNION ALL
    SELECT e.user_id, e.step, min(e.event_ts)
    FROM reached AS r
    JOIN stage_events AS e ON e.user_id = r.user_id AND e.step = r.step + 1 AND e.event_ts >= r.reached_ts
    GROUP BY e.user_id, e.step
),
counted AS (
    SELECT stage_order, stage, (SELECT count(*) FROM reached WHERE step = stage_order) AS users
    FROM (
        VALUES (1, 'visit'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout_start'), (5, 'purchase')
    ) AS stages (stage_order, stage)
)
SELECT *, 100 * users / nullif(lag(users) OVER (ORDER BY stage_order), 0) AS stage_cvr_pct
FROM counted
