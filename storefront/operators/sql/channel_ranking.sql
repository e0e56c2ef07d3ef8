WITH facts AS (
    SELECT channel, event_type, user_id FROM clean_events
    UNION ALL BY NAME SELECT channel, total_amount FROM clean_orders
    UNION ALL BY NAME SELECT channel, spend_usd FROM ad_spend
),
figures AS (
    SELECT
        channel,
        count(DISTINCT user_id) FILTER (event_type = 'visit') AS visitors,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
        round(coalesce(sum(total_amount), 0))::DOUBLE AS earned,
        round(coalesce(sum(spend_usd), 0))::DOUBLE AS spent,
        if(spent > 0, earned / spent, NULL) AS roas,
        if(spent > 0, spent / nullif(buyers, 0), NULL) AS cpa,
        100 * buyers / nullif(visitors, 0) AS cvr_pct
    FROM facts
    WHERE channel IS NOT NULL
    GROUP BY channel
)
SELECT
    channel,
    roas,
    cpa,
    cvr_pct,
    if(roas IS NULL, NULL, (SELECT 1 + count(*) FROM figures WHERE roas > f.roas))::INT AS roas_rank,
    if(cpa IS NULL, NULL, (SELECT 1 + count(*) FROM figures WHERE cpa < f.cpa))::INT AS cpa_rank,
    if(cvr_pct IS NULL, NULL, (SELECT 1 + count(*) FROM figures WHERE cvr_pct > f.cvr_pct))::INT AS cvr_rank,
    roas >= 4 AS breaks_even
FROM figures AS f
