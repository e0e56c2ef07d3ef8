WITH figures AS (
    SELECT
        channel,
        count(DISTINCT user_id) FILTER (event_type = 'visit') AS visitors,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS purchasers,
        (SELECT round(sum(total_amount))::DOUBLE FROM clean_orders WHERE channel = e.channel) AS earned,
        (SELECT avg(total_amount) FROM clean_orders WHERE channel = e.channel) AS per_order,
        (SELECT coalesce(round(sum(spend_usd)), 0)::DOUBLE FROM ad_spend WHERE channel = e.channel) AS spent
    FROM clean_events AS e
    GROUP BY channel
)
SELECT
    channel,
    visitors,
    purchasers,
    round((100 * purchasers / nullif(visitors, 0))::DECIMAL(30, 8), 2)::DOUBLE AS cvr_pct,
    earned AS revenue,
    round(per_order::DECIMAL(30, 8), 2)::DOUBLE AS aov,
    spent AS ad_spend,
    if(spent = 0, 'No Spend (Free)', round((earned / nullif(spent, 0))::DECIMAL(30, 8), 1) || 'x') AS roas,
    if(spent = 0, 'No Spend (Free)', '$' || round((spent / nullif(purchasers, 0))::DECIMAL(30, 8), 2)) AS cpa
FROM figures
